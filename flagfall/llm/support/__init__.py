"""Shared utilities for the text operators: NumPy batching, tokenization, sampling and an optimizer."""
