"""Preparing text for language-model training: scoring, deduplicating, cleaning, tokenizing and packing documents."""
