"""Preparing text for language-model training: cleaning, dedup, search, mixing and packing."""
