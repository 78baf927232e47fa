"""Preparation of language-model training data: cleaning, de-duplication, scoring, search and packing."""
