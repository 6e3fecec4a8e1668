"""Preparing text for language-model training: cleaning, deduplication, selection, packing."""
