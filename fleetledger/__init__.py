"""fleetledger: Spark jobs for a connected-home fleet and the prepaid wallets that pay for it.

The package applies whole tables (or streams) of device messages and API requests to
tables of state and returns the new state plus one verdict per request.

Layout:

* ``sources``    typed table readers, request decoding, dump loading, snapshot sinks
* ``functions``  column expressions (values, amounts, emails, addresses, ranking)
* ``operators``  DataFrame-in / DataFrame-out operators grouped by domain
* ``plans``      named queries: read the tables under a folder and run operators
* ``streaming``  Structured Streaming forms of the ingest, discovery and ledger jobs
"""

__all__ = ["session"]
