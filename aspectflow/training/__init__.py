"""Distributed training of the eight aspect classifiers."""
