"""Corpus preparation for language-model training: filters, joins, search, mixing, tokens."""
