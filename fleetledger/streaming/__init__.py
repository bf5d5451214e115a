"""Structured Streaming forms of the ingest, discovery and ledger jobs.

Each job reads its feed with ``readStream`` and a declared schema, keeps its state in a
checkpoint under ``spark.checkpoint.dir``, and writes snapshots named by batch id, so a
replayed batch rewrites the same files and changes nothing.
"""
