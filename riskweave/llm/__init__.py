"""Corpus preparation for language-model training: extraction, filtering, de-duplication, packing."""
