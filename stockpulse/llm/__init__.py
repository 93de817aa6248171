"""Preparation of language-model training text: duplicates, leaks, licences, quality, formatting, sharding and packing."""
