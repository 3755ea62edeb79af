"""Preparing text corpora for language-model training.

Each module holds one operator that works on DataFrames with the columns
``doc_id`` and ``text`` (vectors: ``vec_id`` and ``embedding``); ``jobs`` has
the ready-to-run forms that take a session and a folder of tables.
"""
