"""Named queries: each reads the tables under ``root`` and runs the operators.

Every query has the signature ``(spark, root, **parameters) -> DataFrame`` and returns a
lazy DataFrame; nothing is collected.
"""
