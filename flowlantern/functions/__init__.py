"""Column expressions: feature values, labels, hashes, time buckets, JSON payloads and alert text."""
