"""Corpus preparation for language-model training: filtering, deduplication, tokenization, sharding and search.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Nothing else in skyledger
depends on this package.
"""
