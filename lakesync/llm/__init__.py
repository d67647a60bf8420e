"""Preparation of text corpora for model training: cleaning, deduplication, mixing and packing."""
