"""Near-duplicate document detection using SimHash and a Gray-order hierarchical index."""
