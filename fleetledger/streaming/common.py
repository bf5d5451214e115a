"""Helpers shared by the streaming jobs: run folders, feed sources, keyed state and written changes.

What a job must remember is in Spark's state store. A batch writes only what it changed; readers take the
newest row of each key.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..session import checkpoint_dir
from ..sources.schemas import schema_of


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def keep_state_on_disk(spark: SparkSession) -> None:
    """State of the streams started from now on may outgrow the memory of the executors."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a streaming job, under the shared checkpoint folder."""
    return os.path.join(checkpoint_dir(spark), f"{job}-{uuid.uuid4().hex}")


def feed(spark: SparkSession, root: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table under ``root``, a file or a folder of files, read as a stream with its declared schema."""
    reader = spark.readStream.schema(schema_of(name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A pattern that matches only the table: a stream takes a plain path for a folder.
    return reader.parquet(f"{root}/{name}.parque[t]")


def read_written(spark: SparkSession, path: str) -> DataFrame | None:
    """What a stream has written to ``path``, or None if it had no batch yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def write_changes(path: str) -> Callable[[DataFrame, int], None]:
    """Sink that writes the rows of each batch to a folder of its own; a repeated batch replaces them."""
    return lambda batch, batch_id: batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def newest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame | None:
    """Of all changes written to ``path``, the last one of each key; None if there was no batch yet."""
    changes = read_written(spark, path)
    if changes is None:
        return None
    columns = [c for c in changes.columns if c != "batch"]
    return changes.groupBy(*[F.col(k).alias(f"__by_{k}") for k in keys]).agg(F.max_by(F.struct(*columns), "batch").alias("row")).select("row.*")
