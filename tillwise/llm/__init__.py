"""Text preprocessing for language-model training: filtering, deduplication, privacy and packing.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``.
"""
