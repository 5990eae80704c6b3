"""Resample a corpus to target domain weights, using a classifier's domain probabilities for each document."""
