"""Listing views over the device registry.

Joins to the fixed catalogs (device and capability types) are plain equi-joins: the
planner broadcasts them from their measured size and adaptive execution re-checks the
choice at run time, so nothing here assumes a dimension stays small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.times import ntz

from ..functions.ranking import global_rank


def _is_true(c: str):
    # NULL fails an "= true" test, as in SQL.
    return F.coalesce(F.col(c), F.lit(False))


def device_catalog(devices: DataFrame, device_types: DataFrame) -> DataFrame:
    """Every device with its type name; never drops a device."""
    types = device_types.select(F.col("id").alias("__type_id"), F.col("name").alias("type_name"))
    return (devices.join(types, devices.device_type_id == types.__type_id, "left")
            .select("id", "device_id", "device_name", "device_type_code", "device_type_id", "type_name",
                    "location_id", "ip_address", "mac_address", "firmware_version", "is_online", "last_seen",
                    "is_enabled"))


def visible_enabled_capabilities(caps: DataFrame, devices: DataFrame, device_types: DataFrame,
                                 capability_types: DataFrame) -> DataFrame:
    """Visible capabilities of enabled devices whose type id is known, with optional capability type."""
    c = caps.filter(_is_true("is_visible")).select(
        "id", F.col("device_id").alias("__device_pk"), "capability_code", "capability_name", "current_value",
        "last_updated", "display_order", "capability_type_id")
    d = devices.filter(_is_true("is_enabled")).select(
        F.col("id").alias("__device_pk"), "device_id", "device_name", "device_type_id")
    t = device_types.select(F.col("id").alias("device_type_id"), F.col("name").alias("type_name"))
    ct = capability_types.select(F.col("id").alias("capability_type_id"), "value_type", "unit", "is_writable")
    return (c.join(d, "__device_pk").join(t, "device_type_id")
            .join(ct, "capability_type_id", "left"))


def capability_catalog(caps: DataFrame, devices: DataFrame, device_types: DataFrame,
                       capability_types: DataFrame) -> DataFrame:
    """Visible capabilities of enabled devices, ranked by device name, display order, name, id."""
    rows = visible_enabled_capabilities(caps, devices, device_types, capability_types).select(
        "id", "device_id", "device_name", "type_name", "capability_code", "capability_name", "current_value",
        "last_updated", "value_type", "unit", "is_writable", "display_order")
    order = [F.col("device_name").asc_nulls_first(), F.col("display_order").asc_nulls_first(),
             F.col("capability_name").asc_nulls_first(), F.col("id").asc()]
    return global_rank(rows, order)


def controllable_capabilities(caps: DataFrame, devices: DataFrame, capability_types: DataFrame) -> DataFrame:
    """Visible, writable capabilities of enabled, online devices."""
    c = caps.filter(_is_true("is_visible")).select(
        "id", F.col("device_id").alias("__device_pk"), "capability_code", "capability_name", "current_value",
        "capability_type_id")
    d = devices.filter(_is_true("is_enabled") & _is_true("is_online")).select(
        F.col("id").alias("__device_pk"), "device_id", "device_name", "command_topic")
    ct = capability_types.filter(_is_true("is_writable")).select(
        F.col("id").alias("capability_type_id"), "value_type", "unit", "min_value", "max_value")
    return (c.join(d, "__device_pk").join(ct, "capability_type_id")
            .select("id", "device_id", "device_name", "capability_code", "capability_name", "current_value",
                    "value_type", "unit", "min_value", "max_value", "command_topic"))


def recent_events(events: DataFrame, devices: DataFrame, as_of: dt.datetime, days: int = 7) -> DataFrame:
    """Events at or after ``as_of`` minus ``days`` (no upper bound), newest first; deviceless ones stay."""
    cutoff = as_of - dt.timedelta(days=days)
    e = events.filter(F.col("timestamp") >= ntz(cutoff))
    d = devices.select(F.col("id").alias("__device_pk"), F.col("device_id").alias("device_key"), "device_name")
    rows = (e.join(d, e.device_id == d.__device_pk, "left")
            .select("id", "event_type", "device_id", "device_key", "device_name", "title", "severity", "timestamp"))
    return global_rank(rows, [F.col("timestamp").desc(), F.col("id").desc()])


def list_devices(devices: DataFrame) -> DataFrame:
    """All devices by name in code-point order, id breaking ties, with the device count on each row."""
    rows = devices.select("id", "device_id", "device_name")
    return global_rank(rows, [F.col("device_name").asc_nulls_first(), F.col("id").asc()], total_col="total")


def pending_commands(commands: DataFrame) -> DataFrame:
    """Commands whose status is exactly 'pending', oldest first (NULL creation time last)."""
    rows = (commands.filter(F.col("status") == "pending")
            .select("id", "device_id", "capability_code", "command_name", "command_value", "created_at"))
    return global_rank(rows, [F.col("created_at").asc_nulls_last(), F.col("id").asc()])
