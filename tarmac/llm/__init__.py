"""Preparing text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id, text,
lang, source``) or vectors, and a function of (spark, folder) that applies it
to the stored tables of a folder. Operators read only the columns they name, so
further columns of any name may be present.
"""
