"""Preparing text corpora for language-model training: filters, near-duplicates, packing, scoring and output."""
