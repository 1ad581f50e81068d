"""Operators for preparing language-model training data: deduplication, filtering, mixing, tokenising and packing."""
