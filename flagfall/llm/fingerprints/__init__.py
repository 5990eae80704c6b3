"""Document fingerprinting with locally consistent parsing, which hashes passages independently of their offset."""
