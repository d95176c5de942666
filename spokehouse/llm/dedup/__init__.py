"""Corpus deduplication for lines (``lines``), whole documents (``simhash``) and vectors (``embeddings``).

Each operator first collapses exact duplicates into one row, so they add no comparisons however many there are.
"""
