"""Queries that maintain the device registry and check the stored tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..functions.times import ntz
from ..operators import quality, registry, sessions, settings
from ..sources.runs import run_folder, write_table
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables

REGISTRY_COLUMNS = ("device_id", "device_name", "device_type_code", "location_id", "ip_address", "mac_address",
                    "firmware_version", "discovery_topic", "is_online", "last_seen", "last_discovery", "is_new")


def registry_after_discoveries(t: Tables) -> DataFrame:
    cfg = settings.settings_values(t.system_settings)
    disc = registry.discoveries(t.device_messages)
    return registry.register_discoveries(t.devices, disc, cfg["default_location_id"], cfg["auto_assign_location"])


def _new_ids(after: DataFrame, devices: DataFrame) -> DataFrame:
    """Ids of devices that are new, above the largest stored one in order of first announcement."""
    largest = devices.agg(F.coalesce(F.max("id"), F.lit(0)).alias("largest"))
    new = after.filter("is_new").select("device_id", "created_at", "updated_at")
    ranked = global_rank(new, [F.col("created_at"), F.col("device_id")], rank_col="number")
    return ranked.join(F.broadcast(largest)).select("device_id", (F.col("largest") + F.col("number")).alias("new_id"), "updated_at")


def register_discoveries(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The registry after every accepted device announcement.

    Writes as one version below ``out`` (a new folder; by default one for this run): ``devices``, the discovery
    ``system_events``, and the ``rejected_announcements``.
    """
    t, out = Tables(spark, root), out or run_folder(spark, "register-discoveries")
    after = write_table(registry_after_discoveries(t), out, "registry")
    found = registry.discoveries(t.device_messages)
    devices = after.join(_new_ids(after, t.devices).drop("updated_at"), "device_id", "left").withColumn("id", F.coalesce("new_id", "id"))
    write_snapshot(spark, {
        "devices": devices.select(t.devices.columns), "system_events": registry.discovery_events(found),
        "rejected_announcements": found.filter("not accepted")}, out)
    return after.select(*REGISTRY_COLUMNS)


def discovery_events(spark: SparkSession, root: str) -> DataFrame:
    """One discovery event per accepted announcement."""
    return registry.discovery_events(registry.discoveries(Tables(spark, root).device_messages))


def announced_capabilities(spark: SparkSession, root: str) -> DataFrame:
    """Entries of stored discovery event payloads."""
    return registry.announced_capabilities(Tables(spark, root).system_events)


def sync_capabilities(spark: SparkSession, root: str) -> DataFrame:
    """Capabilities upserted from announced entries."""
    t = Tables(spark, root)
    announced = registry.announced_capabilities(t.system_events)
    return registry.sync_capabilities(t.device_capabilities, announced, t.devices, t.capability_types)


def conform_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device rows conformed to the declared schema."""
    t = Tables(spark, root)
    return registry.conform_devices(t.devices, t.device_types)


def device_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Topics, IP validity and canonical MAC per device."""
    return registry.device_addresses(Tables(spark, root).devices)


def _stored(t: Tables) -> dict[str, DataFrame]:
    names = ("devices", "device_capabilities", "capability_types", "device_types", "system_settings",
             "system_events", "device_commands", "users", "wallets", "transactions")
    return {n: getattr(t, n) for n in names}


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose foreign key points to no parent."""
    return quality.find_orphans(_stored(Tables(spark, root)))


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every declared constraint violation in the stored tables."""
    return quality.check_constraints(_stored(Tables(spark, root)))


def detect_offline(spark: SparkSession, root: str,
                   timeout_seconds: int = sessions.DEFAULT_TIMEOUT_SECONDS) -> DataFrame:
    """Online sessions per device and the disconnection time after each."""
    return sessions.sessions(sessions.activity(Tables(spark, root).device_messages), timeout_seconds)


def track_presence(spark: SparkSession, root: str, as_of: dt.datetime = dt.datetime(2025, 6, 1),
                   out: str | None = None) -> DataFrame:
    """Which devices are online at ``as_of``, and how long each was; later messages don't count.

    Writes to ``out`` (a new folder; by default one for this run) the ``sessions`` and, derived from
    them, ``devices`` with the new flag and the ``disconnections`` as events.
    """
    t, out, now = Tables(spark, root), out or run_folder(spark, "track-presence"), ntz(as_of)
    known = sessions.activity(t.device_messages.filter(F.col("ts") <= now))
    found = write_table(sessions.sessions(known, sessions.timeout_setting(t.system_settings)), out, "sessions")
    state = sessions.presence(t.devices, found, now)
    write_table(t.devices.drop("is_online").join(state.select("id", "is_online"), "id").select(t.devices.columns), out, "devices")
    write_table(sessions.disconnection_events(t.devices, found, now), out, "disconnections")
    return state


# Reference SQL (DuckDB dialect) for conformance and orphans; the tests compare with it.
CONFORM_DEVICES_SQL = """
SELECT d.id, coalesce(d.device_type_id, t.id) AS device_type_id, d.manufacturer, d.is_online, d.is_enabled,
       d.device_type_id IS NULL AND t.id IS NOT NULL AS backfilled
FROM devices d LEFT JOIN device_types t ON t.type_code = d.device_type_code
"""

FIND_ORPHANS_SQL = """
SELECT 'device_capabilities' AS child_table, 'device_id' AS fk_column, CAST(id AS VARCHAR) AS child_id,
       CAST(device_id AS VARCHAR) AS missing_value
FROM device_capabilities WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT id FROM devices)
UNION ALL
SELECT 'device_capabilities', 'capability_type_id', CAST(id AS VARCHAR), CAST(capability_type_id AS VARCHAR)
FROM device_capabilities WHERE capability_type_id IS NOT NULL
  AND capability_type_id NOT IN (SELECT id FROM capability_types)
UNION ALL
SELECT 'devices', 'device_type_id', CAST(id AS VARCHAR), CAST(device_type_id AS VARCHAR)
FROM devices WHERE device_type_id IS NOT NULL AND device_type_id NOT IN (SELECT id FROM device_types)
UNION ALL
SELECT 'system_events', 'device_id', CAST(id AS VARCHAR), CAST(device_id AS VARCHAR)
FROM system_events WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT id FROM devices)
UNION ALL
SELECT 'device_commands', 'device_id', CAST(id AS VARCHAR), CAST(device_id AS VARCHAR)
FROM device_commands WHERE device_id IS NOT NULL AND device_id NOT IN (SELECT id FROM devices)
UNION ALL
SELECT 'wallets', 'user_id', id, user_id FROM wallets WHERE user_id IS NOT NULL
  AND user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'transactions', 'wallet_id', id, wallet_id FROM transactions WHERE wallet_id IS NOT NULL
  AND wallet_id NOT IN (SELECT id FROM wallets)
"""
