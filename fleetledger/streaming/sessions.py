"""Online sessions of devices from a stream of their messages, right also for late messages.

The state is a streaming aggregation: first and last message and their number for each device and
stretch of time. It never holds single messages of a device, and a late message changes one stretch
only. Each batch writes the stretches that it changed. Sessions are put together from the newest ones
when they are read, so a late message joins two sessions, and the disconnection between them is gone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import sessions
from ..sources.tables import Tables
from .common import feed, keep_state_on_disk, new_run_dir, newest_rows, write_changes


def run(spark: SparkSession, root: str, base: str, timeout_seconds: int, files_per_batch: int | None = None) -> None:
    """Take in all messages that have arrived since the last run with the same ``base`` and timeout."""
    keep_state_on_disk(spark)
    stretches = sessions.stretches(sessions.activity(feed(spark, root, "device_messages", files_per_batch)), timeout_seconds)
    (stretches.writeStream.outputMode("update").foreachBatch(write_changes(f"{base}/stretches"))
     .option("checkpointLocation", f"{base}/_checkpoints").trigger(availableNow=True).start().awaitTermination())


def found(spark: SparkSession, base: str, timeout_seconds: int) -> DataFrame:
    """All sessions known so far, each with the time at which its end was noticed."""
    stretches = newest_rows(spark, f"{base}/stretches", ["device_id", "stretch"])
    if stretches is None:
        stretches = spark.createDataFrame([], sessions.STRETCH_SCHEMA)
    return sessions.merge_stretches(stretches, timeout_seconds)


def stream_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Online sessions and disconnections of every device, built as a stream."""
    base, timeout = new_run_dir(spark, "stream-sessions"), sessions.timeout_setting(Tables(spark, root).system_settings)
    run(spark, root, base, timeout)
    return found(spark, base, timeout)
