"""Tables written by a job, in a folder of their own for every run."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder name for one run of ``job``, below the folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{job}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` as a new table of the run and return the written table."""
    path = f"{folder}/{name}.parquet"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
