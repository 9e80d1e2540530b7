"""Operators that prepare large text corpora for training: filtering, deduplication, scoring, sharding and packing."""
