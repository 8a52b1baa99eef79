"""Column-level rules: cleansing, LOB buckets and call metrics."""
