"""Preparation of training text: deduplication, filtering, mixing, sharding and tokenizing of document tables.

The jobs read a table ``documents`` (doc_id, text, lang, source, n_chars) and,
where they learn from examples, a table ``labels`` (doc_id, quality, toxic).
"""
