"""Corpus preparation for language model training: cleaning, deduplication, filtering, mixing and sequence packing.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Nothing else in the library depends on them.
"""
