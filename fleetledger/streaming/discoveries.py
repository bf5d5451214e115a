"""Continuous discovery registration: registry upserts and discovery events.

Per device key the stream keeps the first type code, the latest name and addresses by
(ts, msg_id), the number of accepted announcements and the first time, as a streaming
aggregation. The registry is the stored devices merged with that state (the same merge
the batch job uses), so a late announcement never overrides newer values and redelivered
messages (removed by a stateful ``distinct``) count once. Events are appended by a file
sink; each batch writes the state of the keys that it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import registry, settings
from ..sources.tables import Tables
from .common import feed, keep_state_on_disk, new_run_dir, newest_rows, write_changes

OUT_COLUMNS = ("device_id", "device_name", "device_type_code", "location_id", "ip_address", "mac_address",
               "firmware_version", "is_online", "last_seen", "last_discovery")


def run(spark: SparkSession, root: str, base: str, files_per_batch: int | None = None) -> None:
    """Take in all announcements that have arrived since the last run with the same ``base``."""
    keep_state_on_disk(spark)
    disc = registry.discoveries(feed(spark, root, "device_messages", files_per_batch))
    events = (registry.discovery_events(disc).writeStream.format("parquet")
              .option("checkpointLocation", f"{base}/_checkpoints/events")
              .trigger(availableNow=True).start(f"{base}/events"))
    per_key = registry.discovery_aggregates(disc)

    state = (per_key.writeStream.outputMode("update").foreachBatch(write_changes(f"{base}/state"))
             .option("checkpointLocation", f"{base}/_checkpoints/state")
             .trigger(availableNow=True).start())
    events.awaitTermination()
    state.awaitTermination()


def stream_discoveries(spark: SparkSession, root: str) -> DataFrame:
    """The registry after every announcement of the feed, built as a stream."""
    t = Tables(spark, root)
    base = new_run_dir(spark, "stream-discoveries")
    run(spark, root, base)
    per_key = newest_rows(spark, f"{base}/state", ["__key"])
    cfg = settings.settings_values(t.system_settings)
    if per_key is None:
        per_key = registry.discovery_aggregates(registry.discoveries(t.device_messages.limit(0)))
    out = registry.apply_discovery_aggregates(t.devices, per_key, cfg["default_location_id"],
                                              cfg["auto_assign_location"])
    return out.select(*OUT_COLUMNS)
