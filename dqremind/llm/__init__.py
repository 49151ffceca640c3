"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation on a table of documents (``doc_id``, ``text`` and
any other columns) or of embeddings. Nothing outside this package imports it.
"""
