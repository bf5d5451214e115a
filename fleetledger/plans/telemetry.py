"""Queries over the device registry and the sensor feed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import catalog, retention, settings, telemetry
from ..sources.runs import run_folder, write_table
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables


def _verdicts(t: Tables) -> DataFrame:
    return telemetry.reading_verdicts(t.device_messages, t.devices, t.device_capabilities)


def _accepted(t: Tables) -> DataFrame:
    return telemetry.accepted_readings(_verdicts(t))


def device_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every registered device with its type name (the full listing view)."""
    t = Tables(spark, root)
    return catalog.device_catalog(t.devices, t.device_types)


def capability_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Visible capabilities of enabled devices with type details, ranked for display."""
    t = Tables(spark, root)
    return catalog.capability_catalog(t.device_capabilities, t.devices, t.device_types, t.capability_types)


def controllable_capabilities(spark: SparkSession, root: str) -> DataFrame:
    """Capabilities a user can command now."""
    t = Tables(spark, root)
    return catalog.controllable_capabilities(t.device_capabilities, t.devices, t.capability_types)


def recent_events(spark: SparkSession, root: str, as_of: dt.datetime = retention.DEFAULT_AS_OF) -> DataFrame:
    """Events of the seven days before ``as_of`` (and later), newest first."""
    t = Tables(spark, root)
    return catalog.recent_events(t.system_events, t.devices, as_of)


def list_devices(spark: SparkSession, root: str) -> DataFrame:
    """All devices by name with the device count."""
    return catalog.list_devices(Tables(spark, root).devices)


def pending_commands(spark: SparkSession, root: str) -> DataFrame:
    """Commands waiting to be sent, oldest first."""
    return catalog.pending_commands(Tables(spark, root).device_commands)


def ingest_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One verdict per reading of the broker feed.

    Writes as one version below ``out`` (a new folder; by default one for this run): the readings' ``capability_history``,
    ``device_capabilities`` with their current values, ``devices`` with last_seen and is_online, and ``rejected_readings``.
    """
    t, out = Tables(spark, root), out or run_folder(spark, "ingest-readings")
    v = write_table(_verdicts(t), out, "verdicts")
    accepted = telemetry.accepted_readings(v)
    write_snapshot(spark, {
        "capability_history": telemetry.history_rows(accepted),
        "device_capabilities": telemetry.apply_current_values(t.device_capabilities, accepted).drop("updated"),
        "devices": telemetry.apply_liveness(t.devices, accepted).drop("changed"),
        "rejected_readings": v.filter("not accepted")}, out)
    return v.select("msg_id", "ts", "device_capability_id", "accepted", "reason", "value", "quality")


def resolve_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings matched to device and capability ids."""
    t = Tables(spark, root)
    return telemetry.resolve_readings(t.device_messages, t.devices, t.device_capabilities)


def append_history(spark: SparkSession, root: str) -> DataFrame:
    """History rows appended for accepted readings."""
    return telemetry.history_rows(_accepted(Tables(spark, root)))


def current_values(spark: SparkSession, root: str) -> DataFrame:
    """Each capability's current value and time after the readings."""
    t = Tables(spark, root)
    return telemetry.current_values(t.device_capabilities, _accepted(t))


def device_liveness(spark: SparkSession, root: str) -> DataFrame:
    """Each device's last_seen and online flag after the readings."""
    t = Tables(spark, root)
    return telemetry.device_liveness(t.devices, _accepted(t))


def current_capability_state(spark: SparkSession, root: str) -> DataFrame:
    """Current value of every visible capability on each enabled device after all readings."""
    t = Tables(spark, root)
    return telemetry.current_capability_state(t.device_capabilities, t.devices, t.device_types,
                                              t.capability_types, _accepted(t))


def decode_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings unwrapped and typed by value type."""
    t = Tables(spark, root)
    d = telemetry.decode_readings(_accepted(t), t.device_capabilities, t.capability_types)
    return d.select("msg_id", "device_capability_id", "value_type", "raw", "as_bool", "as_long", "as_double",
                    "as_text", "decoded")


def check_readings(spark: SparkSession, root: str) -> DataFrame:
    """Accepted readings with a wrong type, out-of-range value or value outside the allowed list."""
    t = Tables(spark, root)
    return telemetry.check_readings(telemetry.decode_readings(_accepted(t), t.device_capabilities,
                                                              t.capability_types))


def typed_settings(spark: SparkSession, root: str) -> DataFrame:
    """The settings as one typed row."""
    return settings.typed_settings(Tables(spark, root).system_settings)


def expire_history(spark: SparkSession, root: str, as_of: dt.datetime = retention.DEFAULT_AS_OF) -> DataFrame:
    """History kept by the configured retention."""
    t = Tables(spark, root)
    days = settings.settings_values(t.system_settings)["history_retention_days"]
    hist = _accepted(t).select("msg_id", "device_capability_id", "value", "ts")
    return hist.filter(retention.history_kept(days, as_of))


def expire_events(spark: SparkSession, root: str, as_of: dt.datetime = retention.DEFAULT_AS_OF) -> DataFrame:
    """Events kept by the 90-day rule for low and medium severities."""
    ev = retention.expire_events(Tables(spark, root).system_events, as_of)
    return ev.select("id", "event_type", "device_id", "severity", "timestamp")


def expire_commands(spark: SparkSession, root: str, as_of: dt.datetime = retention.DEFAULT_AS_OF) -> DataFrame:
    """Commands kept by the 30-day rule for finished commands."""
    cm = retention.expire_commands(Tables(spark, root).device_commands, as_of)
    return cm.select("id", "device_id", "status", "created_at")


def retention_cleanup(spark: SparkSession, root: str, as_of: dt.datetime = retention.DEFAULT_AS_OF,
                      out: str | None = None) -> DataFrame:
    """Rows before, removed and kept per table for one cleanup run.

    Writes what is kept of ``capability_history``, ``system_events`` and ``device_commands`` as one version below ``out``.
    """
    t, out = Tables(spark, root), out or run_folder(spark, "retention-cleanup")
    days = settings.settings_values(t.system_settings)["history_retention_days"]
    write_snapshot(spark, {
        "capability_history": telemetry.history_rows(_accepted(t)).filter(retention.history_kept(days, as_of, "timestamp")),
        "system_events": retention.expire_events(t.system_events, as_of),
        "device_commands": retention.expire_commands(t.device_commands, as_of)}, out)
    hist = _accepted(t).select("msg_id", "ts")
    return (retention.retention_report("capability_history", hist, retention.history_removed(days, as_of))
            .unionByName(retention.retention_report("system_events", t.system_events.select("timestamp", "severity"),
                                                    retention.event_removed(as_of)))
            .unionByName(retention.retention_report("device_commands", t.device_commands.select("created_at", "status"),
                                                    retention.command_removed(as_of))))


# Reference SQL (DuckDB dialect, tables registered as views under their names) stating what
# the queries above return; the tests compare each query with it.

DEVICE_CATALOG_SQL = """
SELECT d.id, d.device_id, d.device_name, d.device_type_code, d.device_type_id, t.name AS type_name,
       d.location_id, d.ip_address, d.mac_address, d.firmware_version, d.is_online, d.last_seen, d.is_enabled
FROM devices d LEFT JOIN device_types t ON t.id = d.device_type_id
"""

CAPABILITY_CATALOG_SQL = """
SELECT c.id, d.device_id, d.device_name, t.name AS type_name, c.capability_code, c.capability_name,
       c.current_value, c.last_updated, ct.value_type, ct.unit, ct.is_writable, c.display_order,
       row_number() OVER (ORDER BY d.device_name NULLS FIRST, c.display_order NULLS FIRST,
                          c.capability_name NULLS FIRST, c.id) AS rank
FROM device_capabilities c
JOIN devices d ON d.id = c.device_id
JOIN device_types t ON t.id = d.device_type_id
LEFT JOIN capability_types ct ON ct.id = c.capability_type_id
WHERE c.is_visible AND d.is_enabled
"""

CONTROLLABLE_CAPABILITIES_SQL = """
SELECT c.id, d.device_id, d.device_name, c.capability_code, c.capability_name, c.current_value,
       ct.value_type, ct.unit, ct.min_value, ct.max_value, d.command_topic
FROM device_capabilities c
JOIN devices d ON d.id = c.device_id
JOIN capability_types ct ON ct.id = c.capability_type_id
WHERE c.is_visible AND d.is_enabled AND d.is_online AND ct.is_writable
"""

RECENT_EVENTS_SQL = """
SELECT e.id, e.event_type, e.device_id, d.device_id AS device_key, d.device_name, e.title, e.severity,
       e.timestamp, row_number() OVER (ORDER BY e.timestamp DESC, e.id DESC) AS rank
FROM system_events e LEFT JOIN devices d ON d.id = e.device_id
WHERE e.timestamp >= TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 7 DAY
"""

LIST_DEVICES_SQL = """
SELECT id, device_id, device_name, row_number() OVER (ORDER BY device_name NULLS FIRST, id) AS rank,
       count(*) OVER () AS total
FROM devices
"""

PENDING_COMMANDS_SQL = """
SELECT id, device_id, capability_code, command_name, command_value, created_at,
       row_number() OVER (ORDER BY created_at NULLS LAST, id) AS rank
FROM device_commands WHERE status = 'pending'
"""

EXPIRE_EVENTS_SQL = """
SELECT id, event_type, device_id, severity, timestamp FROM system_events
WHERE NOT coalesce(timestamp < TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 90 DAY
                   AND severity IN ('low', 'medium'), false)
"""

EXPIRE_COMMANDS_SQL = """
SELECT id, device_id, status, created_at FROM device_commands
WHERE NOT coalesce(created_at < TIMESTAMP '2025-06-01 00:00:00' - INTERVAL 30 DAY
                   AND status IN ('acknowledged', 'failed'), false)
"""

READING_VERDICTS_SQL = """
WITH r AS (SELECT DISTINCT msg_id, ts, device_id, capability_code, value, quality
           FROM device_messages WHERE kind = 'reading'),
k AS (SELECT d.id AS device_pk, d.device_id AS dkey, c.id AS cap_id, c.capability_code AS code
      FROM devices d JOIN device_capabilities c ON c.device_id = d.id),
v AS (SELECT r.*, k.cap_id, k.device_pk,
             CASE WHEN r.quality IS NOT NULL AND r.quality NOT IN ('good', 'bad', 'uncertain', 'timeout')
                       THEN 'bad_quality'
                  WHEN k.cap_id IS NULL THEN 'unknown_capability'
                  WHEN r.value IS NULL THEN 'null_value' END AS reason
      FROM r LEFT JOIN k ON k.dkey = r.device_id AND k.code = r.capability_code)
"""

INGEST_READINGS_SQL = READING_VERDICTS_SQL + """
SELECT msg_id, ts, cap_id AS device_capability_id, reason IS NULL AS accepted, reason, value,
       CASE WHEN reason = 'bad_quality' THEN NULL ELSE coalesce(quality, 'good') END AS quality
FROM v
"""

CURRENT_VALUES_SQL = READING_VERDICTS_SQL + """
, latest AS (SELECT cap_id, arg_max(value, (ts, msg_id)) AS value, max(ts) AS ts
             FROM v WHERE reason IS NULL GROUP BY cap_id)
SELECT c.id, CASE WHEN l.cap_id IS NULL THEN c.current_value ELSE l.value END AS current_value,
       CASE WHEN l.cap_id IS NULL THEN c.last_updated ELSE l.ts END AS last_updated
FROM device_capabilities c LEFT JOIN latest l ON l.cap_id = c.id
"""

DEVICE_LIVENESS_SQL = READING_VERDICTS_SQL + """
, seen AS (SELECT device_pk, max(ts) AS ts FROM v WHERE reason IS NULL GROUP BY device_pk)
SELECT d.id, d.device_id, CASE WHEN s.device_pk IS NULL THEN d.last_seen ELSE s.ts END AS last_seen,
       CASE WHEN s.device_pk IS NULL THEN d.is_online ELSE true END AS is_online,
       s.device_pk IS NOT NULL AS changed
FROM devices d LEFT JOIN seen s ON s.device_pk = d.id
"""

EXPIRE_HISTORY_SQL = READING_VERDICTS_SQL + """
, n AS (SELECT max(TRY_CAST(trim(setting_value) AS INTEGER)) AS days FROM system_settings
        WHERE setting_key = 'history_retention_days')
SELECT msg_id, cap_id AS device_capability_id, value, ts FROM v, n
WHERE reason IS NULL AND NOT coalesce(ts < TIMESTAMP '2025-06-01 00:00:00' - to_days(n.days), false)
"""
