"""Corpus preparation for language models: cleaning, de-duplication, search and packing."""
