"""Operators that prepare text for language-model training: scoring, duplicates, leaks, packing, sharding."""
