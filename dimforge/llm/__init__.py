"""Operators that prepare text for training language models.

Each module holds one operator and the query that applies it to a table:
deduplication, quality rules, page extraction, packing, masking of personal
data, language identification and tokenization.
"""
