"""Prepare text corpora for training language models: filter, deduplicate, scan, encode and pack.

Operators take a DataFrame of documents with the columns ``doc_id`` and ``text``.
"""
