"""Text corpus preparation for language model training: scoring, filtering, deduplication, mixing, tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they handle edge cases
the same way: null text is treated as empty, long texts are never truncated, every row gets its own result
even if it is a duplicate or has a null id, empty input produces empty output, and extra columns are
ignored regardless of their names.
"""
