"""Text preprocessing for LLM training: extraction, filtering, deduplication, redaction and packing.

A corpus is a DataFrame with a `doc_id` and a `text` column. Nothing else in the library depends on this package.
"""
