"""Toxicity scoring using a bidirectional GRU with attention pooling, applied to every window of a document."""
