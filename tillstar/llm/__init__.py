"""Text corpus preparation for language model training: scoring, cleaning, deduplication, mixing and formatting.

Operators take a DataFrame of documents with at least `doc_id` and `text`. Other columns may have any name: an operator
passes them through or ignores them, and overwrites only those that share a name with one of its output columns.
"""
