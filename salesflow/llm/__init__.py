"""Preparing text for language-model training: cleaning, deduplication, mixing,
tokenizing and packing of a table of documents, and near-duplicates of vectors.

Documents are rows of ``doc_id`` (long), ``text``, ``lang``, ``source`` and ``n_chars``.
Every operator reads only the columns it names, so further columns never clash.
"""
