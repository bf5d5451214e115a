"""Several tables written as one version: readers see all of them or none.

Each version has a folder of its own. Its record, a one-row table that names the version and its
tables, is written last. A job that stops earlier leaves files that no record names, so readers go
on with the version before.
"""

from __future__ import annotations

import json
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .runs import write_table

RECORD = "version string, tables map<string,string>"


def write_snapshot(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write ``tables`` as the newest version below ``folder`` and return them as written.

    A table may be computed from an older version in the same folder; that one stays as it is.
    """
    version = f"{time.time_ns():020}-{uuid.uuid4().hex[:8]}"
    written = {name: write_table(table, f"{folder}/{version}", name) for name, table in tables.items()}
    schemas = {name: table.schema.json() for name, table in written.items()}
    # A single file: the record is there as a whole or not at all.
    spark.createDataFrame([(version, schemas)], RECORD).coalesce(1).write.mode("append").parquet(f"{folder}/versions")
    return written


def read_snapshot(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Tables of the newest complete version below ``folder``."""
    versions = spark.read.schema(RECORD).parquet(f"{folder}/versions")
    newest = versions.agg(F.max_by("tables", "version").alias("tables"), F.max("version").alias("version")).first()
    return {name: spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(f"{folder}/{newest.version}/{name}.parquet")
            for name, schema in newest.tables.items()}
