"""Preparation of text corpora for language-model training: deduplication, filtering, decontamination, packing."""
