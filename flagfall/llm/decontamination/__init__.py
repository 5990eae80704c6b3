"""Fuzzy matching of benchmark passages in documents using q-gram filtering and banded alignment."""
