"""Device registry maintenance: discoveries, capability sync, conformance, addresses, orphans.

Discoveries are folded per device key with ``min_by`` / ``max_by`` over (ts, msg_id):
"the first announcement fixes, the latest refreshes" becomes one partial aggregate, so a
device that announces itself very often does not overload a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.addresses import TOPIC_ROOT, canonical_mac, ip_valid, mac_valid, topics
from ..functions.values import json_doc
from ..sources.tables import one_per_key

DISCOVERY_TITLE = "Appareil découvert"
# Event description: this prefix followed by the announced device name.
DISCOVERY_DESCRIPTION_PREFIX = "Nouvel appareil: "
DISCOVERY_SEVERITY = "low"


def discoveries(messages: DataFrame) -> DataFrame:
    """Discovery messages (one per message id) with their verdict and canonical addresses."""
    d = one_per_key(messages.filter(F.col("kind") == "discovery"),
                    "msg_id", "ts", "device_id", "device_name", "device_type_code", "ip_address", "mac_address",
                    "firmware_version", "capabilities")
    reason = (F.when(F.col("device_name").isNull(), F.lit("missing_name"))
              .when(F.col("device_type_code").isNull(), F.lit("missing_type"))
              .when(~F.coalesce(ip_valid("ip_address"), F.lit(True)), F.lit("invalid_ip"))
              .when(~F.coalesce(mac_valid("mac_address"), F.lit(True)), F.lit("invalid_mac")))
    return d.withColumn("reason", reason).withColumn("accepted", reason.isNull()) \
        .withColumn("mac", canonical_mac("mac_address"))


def discovery_aggregates(disc: DataFrame) -> DataFrame:
    """Per device key over accepted discoveries: first type code, latest fields, count, first ts.

    Columns: __key, __type, __l (struct of the latest name, ip_address, mac, firmware_version,
    ts), __first_ts, __n. Works on a batch or as a streaming aggregation.
    """
    acc = disc.filter(F.col("accepted"))
    order = F.struct("ts", "msg_id")
    latest = F.max_by(F.struct("device_name", "ip_address", "mac", "firmware_version", "ts"), order)
    return acc.groupBy(F.col("device_id").alias("__key")).agg(
        F.min_by(F.col("device_type_code"), order).alias("__type"),
        latest.alias("__l"), F.min("ts").alias("__first_ts"), F.count(F.lit(1)).alias("__n"))


def register_discoveries(devices: DataFrame, disc: DataFrame, default_location: int | None,
                         auto_assign: bool | None, root: str = TOPIC_ROOT) -> DataFrame:
    """The registry after all accepted discoveries: all devices, with ``is_new`` and ``touched``."""
    return apply_discovery_aggregates(devices, discovery_aggregates(disc), default_location, auto_assign, root)


def apply_discovery_aggregates(devices: DataFrame, per_key: DataFrame, default_location: int | None,
                               auto_assign: bool | None, root: str = TOPIC_ROOT) -> DataFrame:
    """Merge per-key discovery aggregates into the registry (full outer join on the device key)."""
    j = devices.join(per_key, devices.device_id == per_key.__key, "full_outer")
    stored = F.col("id").isNotNull() | F.col("device_id").isNotNull()
    touched = F.col("__key").isNotNull()
    is_new = touched & ~stored
    key = F.coalesce(F.col("device_id"), F.col("__key"))
    disc_t, cmd_t, status_t = topics(key, root)
    location = F.lit(default_location).cast("bigint") if auto_assign else F.lit(None).cast("bigint")
    latest_ts = F.col("__l.ts")

    def pick(new_value, refreshed_value, column):
        return (F.when(is_new, new_value).when(touched, refreshed_value).otherwise(F.col(column)))

    cols = {
        "id": F.col("id"),
        "device_id": key,
        "device_name": pick(F.col("__l.device_name"), F.col("__l.device_name"), "device_name"),
        "device_type_code": pick(F.col("__type"), F.col("device_type_code"), "device_type_code"),
        "device_type_id": F.col("device_type_id"),
        "location_id": pick(location, F.col("location_id"), "location_id"),
        "ip_address": pick(F.col("__l.ip_address"), F.col("__l.ip_address"), "ip_address"),
        "mac_address": pick(F.col("__l.mac"), F.col("__l.mac"), "mac_address"),
        "firmware_version": pick(F.col("__l.firmware_version"), F.col("__l.firmware_version"), "firmware_version"),
        "manufacturer": F.col("manufacturer"),
        "discovery_topic": pick(disc_t, F.col("discovery_topic"), "discovery_topic"),
        "command_topic": pick(cmd_t, F.col("command_topic"), "command_topic"),
        "status_topic": pick(status_t, F.col("status_topic"), "status_topic"),
        "is_online": pick(F.lit(True), F.lit(True), "is_online"),
        "last_seen": pick(F.when(F.col("__n") >= 2, latest_ts), latest_ts, "last_seen"),
        "last_discovery": pick(latest_ts, latest_ts, "last_discovery"),
        "connection_quality": F.col("connection_quality"),
        "is_enabled": F.when(is_new, F.lit(True)).otherwise(F.col("is_enabled")),
        "user_notes": F.col("user_notes"),
        "created_at": F.when(is_new, F.col("__first_ts")).otherwise(F.col("created_at")),
        "updated_at": F.when(touched, latest_ts).otherwise(F.col("updated_at")),
    }
    return j.select(*[c.alias(n) for n, c in cols.items()], is_new.alias("is_new"), touched.alias("touched"))


def discovery_events(disc: DataFrame) -> DataFrame:
    """One low-severity discovery event per accepted announcement, repeats included."""
    acc = disc.filter(F.col("accepted"))
    return acc.select(
        "msg_id", "device_id", F.lit("discovery").alias("event_type"), F.lit(DISCOVERY_SEVERITY).alias("severity"),
        F.lit(DISCOVERY_TITLE).alias("title"),
        F.concat(F.lit(DISCOVERY_DESCRIPTION_PREFIX), F.col("device_name")).alias("description"),
        F.col("capabilities").alias("event_data"), F.col("ts").alias("timestamp"))


def announced_capabilities(events: DataFrame) -> DataFrame:
    """One row per member of each discovery event's payload (a JSON object)."""
    e = events.filter(F.col("event_type") == "discovery").select("id", "device_id", "timestamp", "event_data")
    doc = json_doc(F.col("event_data"))
    entries = F.try_variant_get(doc, "$", "map<string,variant>")
    e = e.select("id", "device_id", "timestamp",
                 F.when(F.col("event_data").rlike(r"^\s*\{"), entries).alias("__m"))
    x = e.select("id", "device_id", "timestamp", F.explode("__m").alias("capability_code", "__v"))
    return x.select("id", "device_id", "capability_code",
                    F.try_variant_get("__v", "$.name", "string").alias("name"),
                    F.try_variant_get("__v", "$.value_type", "string").alias("value_type"),
                    F.try_variant_get("__v", "$.unit", "string").alias("unit"),
                    "timestamp")


def sync_capabilities(caps: DataFrame, announced: DataFrame, devices: DataFrame,
                      capability_types: DataFrame) -> DataFrame:
    """Upsert announced capabilities by (device_id, capability_code); the latest name wins."""
    known = devices.select(F.col("id").alias("device_id"))
    a = announced.filter(F.col("device_id").isNotNull()).join(known, "device_id", "left_semi")
    order = F.struct(F.coalesce(F.col("timestamp"), F.lit("0001-01-01 00:00:00").cast("timestamp_ntz")), F.col("id"))
    latest = a.groupBy("device_id", "capability_code").agg(F.max_by("name", order).alias("__name"),
                                                           F.lit(True).alias("__announced"))
    stored = caps.select("device_id", "capability_code", "capability_name", "capability_type_id",
                         F.lit(True).alias("__stored"))
    j = stored.join(latest, ["device_id", "capability_code"], "full_outer")
    types = capability_types.select(F.col("capability_code").alias("__code"), F.col("id").alias("__tid"))
    j = j.join(types, j.capability_code == types.__code, "left")
    is_new = F.col("__stored").isNull()
    announced_here = F.col("__announced").isNotNull()
    name = F.when(announced_here, F.col("__name")).otherwise(F.col("capability_name"))
    return j.select("device_id", "capability_code", name.alias("capability_name"),
                    F.when(is_new, F.col("__tid")).otherwise(F.col("capability_type_id")).alias("capability_type_id"),
                    is_new.alias("is_new"))


def conform_devices(devices: DataFrame, device_types: DataFrame) -> DataFrame:
    """Device rows with device_type_id backfilled from the exact type code."""
    t = device_types.select(F.col("type_code").alias("__code"), F.col("id").alias("__tid"))
    j = devices.join(t, devices.device_type_code == t.__code, "left")
    backfilled = F.col("device_type_id").isNull() & F.col("__tid").isNotNull()
    return j.select("id", F.coalesce(F.col("device_type_id"), F.col("__tid")).alias("device_type_id"),
                    "manufacturer", "is_online", "is_enabled", backfilled.alias("backfilled"))


def device_addresses(devices: DataFrame, root: str = TOPIC_ROOT) -> DataFrame:
    """Derived topics, IP validity and canonical MAC per device."""
    d_t, c_t, s_t = topics(F.col("device_id"), root)
    match = F.coalesce((F.col("discovery_topic") == d_t) & (F.col("command_topic") == c_t)
                       & (F.col("status_topic") == s_t), F.lit(False))
    return devices.select("id", d_t.alias("discovery_topic"), c_t.alias("command_topic"), s_t.alias("status_topic"),
                          ip_valid("ip_address").alias("ip_valid"), canonical_mac("mac_address").alias("mac"),
                          mac_valid("mac_address").alias("mac_valid"), match.alias("topics_match"))
