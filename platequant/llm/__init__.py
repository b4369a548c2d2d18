"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. They select only the
columns they need, so extra columns cannot cause name collisions. Null text is treated as an empty string, texts
are processed in full, and empty input produces an empty result.
"""
