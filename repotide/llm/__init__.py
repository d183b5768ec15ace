"""Prepare training data for language models: filter, deduplicate, mix, pack and search.

Text operators read ``doc_id`` and ``text``; vector operators read ``vec_id`` and ``embedding``.
Words are delimited by ASCII whitespace. Nothing else in the library imports this package.
"""
