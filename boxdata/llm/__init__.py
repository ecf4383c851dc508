"""Operators that prepare text corpora: deduplication, filtering, mixing and sharding."""
