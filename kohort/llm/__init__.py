"""Preparing text corpora for language-model training: filters, duplicates, extraction, archives, packing."""
