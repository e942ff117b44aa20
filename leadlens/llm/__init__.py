"""Corpus preparation for language-model training: counting, judging, deduplicating, mixing and packing texts."""
