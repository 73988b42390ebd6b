"""Preparing text for language-model training: cleaning, deduplication, packing, formatting."""
