"""Batch jobs that chain operators and write their outputs to given paths."""
