"""Create, update and delete requests of devices applied in order.

A device key can be created, deleted and created again. After any create the key is in use and after
any delete it is free, whether or not the request changed something, so the one before decides about
each. Creates divide the requests of a key into lifetimes, and an update changes the lifetime it falls
into. These are windows over the requests of a key; nothing is replayed row by row.

A numeric reference means the stored device with that id and nothing else: once deleted, it is gone,
even if its key is in use again. New devices get their ids at the end and are reached by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..sources.requests import decode_bodies, field, has_field, last_segment
from . import device_api as api

# Manufacturer recorded for devices created through the API.
DEFAULT_MANUFACTURER = "Hearthware"


def judge_requests(gated: DataFrame, devices: DataFrame) -> DataFrame:
    """Decoded requests with their ``key``, ``outcome`` and ``birth``: the request that created the device, NULL if it was stored.

    Outcomes: created, updated, deleted, conflict, not_found, missing_fields, or the reason of the gate.
    """
    reference = F.when(F.col("action") != "create", last_segment(F.col("path")))
    rows = decode_bodies(gated).withColumn("ref", reference).withColumn("by_id", F.coalesce(reference.rlike(api.DIGITS), F.lit(False)))
    keys = devices.select(F.col("id").alias("numeric"), F.col("device_id").alias("stored_key"))
    rows = rows.join(keys, F.when(F.col("by_id"), F.col("ref").try_cast("bigint")) == F.col("numeric"), "left")
    key = F.when(F.col("action") == "create", field("device_id")).when(F.col("by_id"), F.col("stored_key")).otherwise(F.col("ref"))
    refused = (F.when(~F.col("passed"), F.col("gate_reason"))
               .when((F.col("action") == "create") & (F.size(api.missing_list(api.DEVICE_CREATE_REQUIRED)) > 0), "missing_fields")
               .when(key.isNull(), "not_found"))
    rows = rows.select("*", key.alias("key"), refused.alias("refused")).drop("numeric", "stored_key")
    stored = devices.select(F.col("device_id").alias("key"), F.lit(True).alias("stored"))
    rows = rows.join(stored, "key", "left")

    # Refused requests change nothing and get partitions of their own.
    part = [F.col("refused").isNull(), F.when(F.col("refused").isNull(), F.col("key")).otherwise(F.col("req_id").cast("string"))]
    earlier = Window.partitionBy(*part).orderBy("ts", "req_id").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*part).orderBy("ts", "req_id").rowsBetween(Window.unboundedPreceding, 0)
    action = F.col("action")
    # The first delete of a stored device always ends it, so later uses of its id find nothing.
    stale = F.col("by_id") & F.coalesce(F.max(action == "delete").over(earlier), F.lit(False))
    rows = rows.withColumn("stale", stale)
    last = F.last(F.when(~F.col("stale") & action.isin("create", "delete"), action), ignorenulls=True).over(earlier)
    in_use = F.coalesce(last == "create", F.col("stored"), F.lit(False)) & ~F.col("stale")
    outcome = (F.when(F.col("refused").isNotNull(), F.col("refused"))
               .when(action == "create", F.when(in_use, "conflict").otherwise("created"))
               .when(in_use, F.concat(action, F.lit("d"))).otherwise("not_found"))
    rows = rows.withColumn("outcome", outcome)
    birth = F.last(F.when(F.col("outcome") == "created", F.col("req_id")), ignorenulls=True).over(so_far)
    return rows.withColumn("birth", birth).drop("stored", "stale", "refused", "by_id", "ref")


def lifetimes(judged: DataFrame) -> DataFrame:
    """One row per ``key`` and ``birth`` that requests touched: whether it ``ended``, and the latest value of each updated field."""
    order = F.struct("ts", "req_id")
    latest = []
    for name, kind in api.PATCH_FIELDS.items():
        given = (F.col("outcome") == "updated") & has_field(name)
        latest.append(F.max_by(F.when(given, F.struct(api.patch_value(name, kind).alias("v"))), F.when(given, order)).alias(f"new_{name}"))
    touched = judged.filter(F.col("outcome").isin("created", "updated", "deleted"))
    return touched.groupBy("key", "birth").agg(
        F.max(F.col("outcome") == "deleted").alias("ended"), F.max(F.when(F.col("outcome") == "updated", F.col("ts"))).alias("changed_at"), *latest)


def _updated(columns: list[str]) -> list[Column]:
    value = {name: F.when(F.col(f"new_{name}").isNotNull(), F.col(f"new_{name}.v")).otherwise(F.col(name)) for name in api.PATCH_FIELDS}
    value["updated_at"] = F.coalesce("changed_at", "updated_at")
    return [value.get(name, F.col(name)).alias(name) for name in columns]


def registry_afterwards(judged: DataFrame, devices: DataFrame, device_types: DataFrame) -> DataFrame:
    """Devices that remain or are new, with their latest fields. New ids follow the largest stored one."""
    lives = lifetimes(judged)
    old = lives.filter("birth is null").withColumnRenamed("key", "device_id")
    kept = devices.join(old, "device_id", "left").filter("ended is null or not ended").select(_updated(devices.columns))
    alive = lives.filter("birth is not null and not ended").drop("key")
    created = judged.filter("outcome = 'created'").select("req_id", "ts", *api.new_device_fields())
    created = created.join(alive, created.req_id == alive.birth).join(
        api.type_ids(device_types), F.col("device_type_code") == F.col("__tcode"), "left")
    largest = devices.agg(F.coalesce(F.max("id"), F.lit(0)).alias("largest"))
    numbered = global_rank(created, [F.col("ts"), F.col("req_id")], rank_col="number").join(F.broadcast(largest))
    new = numbered.withColumns({
        "id": F.col("largest") + F.col("number"), "device_type_id": F.col("__tid"), "manufacturer": F.lit(DEFAULT_MANUFACTURER),
        "is_online": F.lit(False), "is_enabled": F.lit(True), "last_seen": F.lit(None).cast("timestamp_ntz"),
        "connection_quality": F.lit(None).cast("int"), "created_at": F.col("ts"), "updated_at": F.col("ts")})
    return kept.unionByName(new.select(_updated(devices.columns)))
