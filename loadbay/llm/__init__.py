"""Text corpus preparation for language-model training: filtering, search, tokenisation, packing and sharding.

Operators take a DataFrame of documents with required `doc_id` (long) and `text` columns; additional columns
are allowed. Nothing else in loadbay depends on this package.
"""
