"""Rerunnable batch jobs with side effects. Inputs and output locations are passed as arguments."""
