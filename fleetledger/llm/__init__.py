"""Corpus preparation for language-model training: cleaning, de-duplication, mixing and storage.

Each module holds one operator over a table of documents (``doc_id``, ``text``, ...) or of
web pages. :mod:`fleetledger.llm.queries` applies them to a folder of stored tables.
"""
