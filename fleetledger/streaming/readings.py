"""Continuous reading ingest: history append and current state per capability.

Two streaming queries share the feed. One appends accepted readings to a Parquet history
(a file sink, exactly once with its checkpoint). The other keeps, per capability, the
latest accepted reading by (ts, msg_id), the number of accepted readings and the first
reading time as a streaming aggregation; each batch writes the capabilities that it
changed, and the newest row of each is its current state. Redelivered messages are removed by a stateful ``distinct``
on the message columns, so a copy never counts twice, across restarts included. A late
reading joins the history but cannot displace a newer current value, because the
current value is a ``max_by`` over (ts, msg_id), not the last arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import telemetry
from ..sources.tables import Tables
from .common import feed, keep_state_on_disk, new_run_dir, newest_rows, write_changes

STATE_COLUMNS = ["device_capability_id", "current_value", "last_updated", "history_rows", "first_ts"]


def run(spark: SparkSession, root: str, base: str, files_per_batch: int | None = None) -> None:
    """Run both queries until the feed is drained (``availableNow``)."""
    keep_state_on_disk(spark)
    t = Tables(spark, root)
    verdicts = telemetry.reading_verdicts(feed(spark, root, "device_messages", files_per_batch), t.devices, t.device_capabilities)
    accepted = telemetry.accepted_readings(verdicts)
    history = (telemetry.history_rows(accepted).writeStream.format("parquet")
               .option("checkpointLocation", f"{base}/_checkpoints/history")
               .trigger(availableNow=True).start(f"{base}/history"))
    state = accepted.groupBy("device_capability_id").agg(
        F.max_by(F.struct("value", "ts"), F.struct("ts", "msg_id")).alias("__l"),
        F.count(F.lit(1)).alias("history_rows"), F.min("ts").alias("first_ts"))
    state = state.select("device_capability_id", F.col("__l.value").alias("current_value"),
                         F.col("__l.ts").alias("last_updated"), "history_rows", "first_ts")

    current = (state.writeStream.outputMode("update").foreachBatch(write_changes(f"{base}/state"))
               .option("checkpointLocation", f"{base}/_checkpoints/state")
               .trigger(availableNow=True).start())
    history.awaitTermination()
    current.awaitTermination()


def stream_readings(spark: SparkSession, root: str) -> DataFrame:
    """Current state of every capability that received accepted readings, built as a stream."""
    base = new_run_dir(spark, "stream-readings")
    run(spark, root, base)
    snap = newest_rows(spark, f"{base}/state", ["device_capability_id"])
    if snap is None:
        return spark.createDataFrame([], "device_capability_id bigint, current_value string, "
                                         "last_updated timestamp_ntz, history_rows bigint, first_ts timestamp_ntz")
    return snap.select(*STATE_COLUMNS)
