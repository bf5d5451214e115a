"""Typed scans of the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLE_SCHEMAS, schema_of


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared schema (copies in feeds are kept; see ``one_per_key``)."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown table {name!r}")
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def one_per_key(df: DataFrame, *columns: str) -> DataFrame:
    """Project a feed to ``columns`` and keep one row per message.

    Redelivered copies of a message are identical in every column, so the distinct rows of
    any projection that includes the message key are exactly one per key. Projecting first
    lets the scan read only the needed columns, and ``distinct`` runs as a hash aggregate
    with a map-side pass; the key is uniformly spread, so no partition is hot even when
    one device or client dominates the feed.
    """
    return df.select(*columns).distinct()


class Tables:
    """Lazy accessor for the tables under one folder: ``Tables(spark, root).devices``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
