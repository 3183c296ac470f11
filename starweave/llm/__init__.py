"""Preparation of text corpora for model training: cleaning, deduplication and packing."""
