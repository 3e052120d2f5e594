"""Operators for preparing language-model training text: duplicates, tokens, languages, leaks, packing."""
