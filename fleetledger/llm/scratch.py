"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetledger.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name, used by nobody else, below the cluster's checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Later steps read the table instead of computing ``df`` again, and a lost executor costs
    no more than its own tasks.
    """
    folder = shared_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
