"""Aspect classifiers: text feature extraction, model persistence and batch scoring."""
