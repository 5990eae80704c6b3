"""Structured Streaming jobs for incremental processing of trips."""
