"""Corpus operations for language-model training data: filtering, deduplication, scans and packing."""
