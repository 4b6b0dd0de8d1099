"""Text corpus preprocessing for LLM training: filtering, deduplication and sequence packing.

Operators take a DataFrame of documents with a bigint `doc_id` and a string `text`. Nothing else in
the library depends on this subpackage.
"""
