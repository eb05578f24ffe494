"""Operators that prepare text corpora for language-model training: deduplication, filtering, tokens, search."""
