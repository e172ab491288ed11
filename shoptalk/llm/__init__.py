"""Operators for preparing text corpora: cleaning, deduplication, mixing, packing, scoring and search."""
