"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing and packing.

Operators take a DataFrame of documents with ``doc_id`` and ``text`` columns, plus ``lang`` or ``source`` as needed.
"""
