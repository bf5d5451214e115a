"""The device API applied to a whole request log: authentication, gates, create, patch, delete.

Requests are ordered by (ts, req_id). Per-device ordering rules ("first create wins",
"latest patch wins per field", "first delete wins") are windows or ``max_by`` aggregates
keyed by the device, never a loop over requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import parse_bool, parse_integer
from ..sources.requests import DEVICE_PREFIX, decode_bodies, field, field_falsy, has_field, last_segment, request_rows

BEARER = "Bearer "
# Verifier message fragments (French, case-sensitive) that mark an expired or invalid token.
EXPIRED_MARK = "expiré"
INVALID_MARK = "invalide"

DEVICE_CREATE_REQUIRED = ("device_id", "device_name", "device_type_code", "discovery_topic", "command_topic",
                          "status_topic", "last_discovery")
WEBHOOK_PATH = "/api/wallet/webhook/mobile-money"
WEBHOOK_REQUIRED = ("phone", "amount", "reference")

# Device fields a partial update may set, with their stored types.
PATCH_FIELDS = {
    "device_name": "string", "device_type_code": "string", "firmware_version": "string", "ip_address": "string",
    "location_id": "bigint", "user_notes": "string", "manufacturer": "string", "is_online": "boolean",
    "is_enabled": "boolean",
}
DIGITS = r"\A[0-9]+\z"


def classify_auth(api_requests: DataFrame) -> DataFrame:
    """Authentication outcome of every logged request: outcome and HTTP status."""
    r = request_rows(api_requests, "req_id", "authorization", "verify_error")
    auth = F.col("authorization")
    err = F.col("verify_error")
    outcome = (F.when(auth.isNull(), F.lit("no_header"))
               .when(~auth.startswith(BEARER), F.lit("bad_scheme"))
               .when(auth == BEARER, F.lit("empty_token"))
               .when(err.isNull(), F.lit("ok"))
               .when(err.contains(EXPIRED_MARK), F.lit("expired"))
               .when(err.contains(INVALID_MARK), F.lit("invalid"))
               .otherwise(F.lit("error")))
    status = F.when(outcome == "ok", F.lit(None).cast("int")).when(outcome == "error", F.lit(500)).otherwise(F.lit(401))
    return r.select("req_id", outcome.alias("outcome"), status.cast("int").alias("status"))


def device_route_rows(api_requests: DataFrame) -> DataFrame:
    """Create (POST /api/devices), update (PUT) and delete (DELETE /api/devices/<ref>) requests."""
    path = F.col("path")
    create = (F.col("method") == "POST") & (path == "/api/devices")
    by_ref = F.col("method").isin("PUT", "DELETE") & path.startswith(DEVICE_PREFIX)
    r = request_rows(api_requests.filter(create | by_ref), "req_id", "ts", "method", "path", "user_id",
                     "content_type", "body")
    action = (F.when(F.col("method") == "POST", F.lit("create"))
              .when(F.col("method") == "PUT", F.lit("update")).otherwise(F.lit("delete")))
    return r.withColumn("action", action)


def subscription_gate(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Adds passed, reason (unauthenticated, unknown_user, no_subscription, expired) and expires_at."""
    u = users.select(F.col("id").alias("__uid"), F.col("subscription_expires_at").alias("expires_at"))
    j = rows.join(u, rows.user_id == u.__uid, "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("unauthenticated"))
              .when(F.col("__uid").isNull(), F.lit("unknown_user"))
              .when(F.col("expires_at").isNull(), F.lit("no_subscription"))
              .when(F.col("expires_at") < F.col("ts"), F.lit("expired")))
    return j.withColumn("gate_reason", reason).withColumn("passed", reason.isNull()).drop("__uid")


def admin_gate(api_requests: DataFrame, users: DataFrame) -> DataFrame:
    """Would each request pass the administrator check by the stored role?"""
    r = request_rows(api_requests, "req_id", "user_id")
    u = users.select(F.col("id").alias("__uid"), "is_active", "role")
    j = r.join(u, r.user_id == u.__uid, "left")
    reason = (F.when(F.col("user_id").isNull(), F.lit("unauthenticated"))
              .when(F.col("__uid").isNull(), F.lit("unknown_user"))
              .when(~F.coalesce(F.col("is_active"), F.lit(False)), F.lit("inactive"))
              .when(~F.coalesce(F.col("role") == "ADMIN", F.lit(False)), F.lit("not_admin")))
    return j.select("req_id", "user_id", reason.isNull().alias("passed"), reason.alias("reason"))


def resolve_refs(rows: DataFrame, devices: DataFrame, ref_col: str = "ref") -> DataFrame:
    """Adds device_pk: an all-digit reference matches devices.id, any other matches device_id.

    Two equi-joins (one per kind of reference) instead of one OR-join, so both plan as hash
    or sort-merge joins.
    """
    ref = F.col(ref_col)
    digits = F.coalesce(ref.rlike(DIGITS), F.lit(False))
    r = rows.withColumn("__num", F.when(digits, ref.try_cast("bigint"))) \
        .withColumn("__key", F.when(~digits, ref))
    by_id = devices.select(F.col("id").alias("__pk1"))
    by_key = devices.select(F.col("id").alias("__pk2"), F.col("device_id").alias("__dkey"))
    j = r.join(by_id, r.__num == by_id.__pk1, "left")
    j = j.join(by_key, j.__key == by_key.__dkey, "left")
    return j.withColumn("device_pk", F.coalesce(F.col("__pk1"), F.col("__pk2"))) \
        .drop("__num", "__key", "__pk1", "__pk2", "__dkey")


def resolve_devices(api_requests: DataFrame, devices: DataFrame) -> DataFrame:
    """Device references of GET, PUT and DELETE /api/devices/<ref> requests."""
    r = request_rows(api_requests.filter(F.col("path").startswith(DEVICE_PREFIX)
                                         & F.col("method").isin("GET", "PUT", "DELETE")), "req_id", "path")
    r = r.withColumn("ref", last_segment(F.col("path")))
    return resolve_refs(r, devices).select("req_id", "ref", "device_pk", F.col("device_pk").isNotNull().alias("found"))


def missing_list(required) -> Column:
    return F.filter(F.array(*[F.when(field_falsy(k), F.lit(k)) for k in required]), lambda x: x.isNotNull())


def missing_fields(api_requests: DataFrame) -> DataFrame:
    """Required fields absent or falsy in device-create and payment-webhook bodies."""
    create = (F.col("method") == "POST") & (F.col("path") == "/api/devices")
    hook = (F.col("method") == "POST") & (F.col("path") == WEBHOOK_PATH)
    r = request_rows(api_requests.filter(create | hook), "req_id", "method", "path", "content_type", "body")
    d = decode_bodies(r)
    missing = F.when(F.col("path") == WEBHOOK_PATH, missing_list(WEBHOOK_REQUIRED)) \
        .otherwise(missing_list(DEVICE_CREATE_REQUIRED))
    return d.select("req_id", missing.alias("missing"))


def type_ids(device_types: DataFrame) -> DataFrame:
    return device_types.select(F.col("type_code").alias("__tcode"), F.col("id").alias("__tid"))


def _falsy_to_null(key: str, spark_type: str = "string") -> Column:
    value = field(key)
    if spark_type == "bigint":
        value = parse_integer(value)
    return F.when(~field_falsy(key), value)


def new_device_fields() -> list[Column]:
    """Fields of a new device that its create request sets; expects decoded bodies and ``ts``."""
    return [
        field("device_id").alias("device_id"), _falsy_to_null("location_id", "bigint").alias("location_id"),
        _falsy_to_null("user_notes").alias("user_notes"),
        field("device_name").alias("device_name"), field("device_type_code").alias("device_type_code"),
        _falsy_to_null("firmware_version").alias("firmware_version"),
        _falsy_to_null("ip_address").alias("ip_address"), field("mac_address").alias("mac_address"),
        field("discovery_topic").alias("discovery_topic"), field("command_topic").alias("command_topic"),
        field("status_topic").alias("status_topic"),
        F.coalesce(field("last_discovery").try_cast("timestamp_ntz"), F.col("ts")).alias("last_discovery")]


def create_devices(gated: DataFrame, devices: DataFrame, device_types: DataFrame) -> DataFrame:
    """Verdicts of create requests: gate reason, missing_fields, then conflict on the device key.

    The first passing request for a new key creates it; later ones and keys already stored
    are conflicts. Columns: req_id, ts, device_id, accepted, reason, device_type_id,
    location_id, user_notes plus the new device's other fields.
    """
    c = decode_bodies(gated.filter(F.col("action") == "create"))
    c = c.select("*", missing_list(DEVICE_CREATE_REQUIRED).alias("missing"),
                 field("device_id").alias("new_key"))
    stored = devices.select(F.col("device_id").alias("__stored"))
    c = c.join(stored, c.new_key == stored.__stored, "left")
    pre = F.coalesce(F.col("gate_reason"), F.when(F.size("missing") > 0, F.lit("missing_fields")))
    c = c.withColumn("__pre", pre)
    key = F.when(F.col("__pre").isNull(), F.col("new_key")).otherwise(F.concat(F.lit("#"), F.col("req_id").cast("string")))
    w = Window.partitionBy(F.col("__pre").isNull(), key).orderBy("ts", "req_id")
    conflict = F.col("__stored").isNotNull() | (F.row_number().over(w) > 1)
    reason = F.coalesce(F.col("__pre"), F.when(conflict, F.lit("conflict")))
    c = c.withColumn("reason", reason)
    t = type_ids(device_types)
    c = c.withColumn("__code", field("device_type_code")).join(t, F.col("__code") == t.__tcode, "left")
    return c.select("req_id", "ts", F.col("reason").isNull().alias("accepted"), "reason", F.col("__tid").alias("device_type_id"),
                    *new_device_fields())


def patch_value(key: str, spark_type: str) -> Column:
    text = field(key)
    if spark_type == "bigint":
        return parse_integer(text)
    if spark_type == "boolean":
        return parse_bool(text)
    return text


def patch_devices(gated: DataFrame, devices: DataFrame) -> DataFrame:
    """Partial updates: per device and field the latest request carrying the key sets it.

    An absent key keeps the stored value; an explicit JSON null clears it. ``max_by`` over
    (ts, req_id) restricted to requests carrying the key is partially aggregated before
    the shuffle, so a device patched very often costs no more than others.
    """
    u = gated.filter((F.col("action") == "update") & F.col("passed"))
    u = u.withColumn("ref", last_segment(F.col("path")))
    u = resolve_refs(u, devices).filter(F.col("device_pk").isNotNull())
    u = decode_bodies(u)
    order = F.struct("ts", "req_id")
    aggs = [F.max(order).alias("__last")]
    for k, typ in PATCH_FIELDS.items():
        present = has_field(k)
        aggs.append(F.max_by(F.when(present, F.struct(patch_value(k, typ).alias("v"))),
                             F.when(present, order)).alias(f"__p_{k}"))
    latest = u.groupBy(F.col("device_pk").alias("__pk")).agg(*aggs)
    j = devices.join(latest, devices.id == latest.__pk)
    cols = [F.col("id")]
    for k in PATCH_FIELDS:
        cols.append(F.when(F.col(f"__p_{k}").isNotNull(), F.col(f"__p_{k}.v")).otherwise(F.col(k)).alias(k))
    cols.append(F.col("__last.ts").alias("updated_at"))
    return j.select(*cols)


def delete_devices(gated: DataFrame, devices: DataFrame) -> DataFrame:
    """Delete verdicts: deleted, not_found, already_deleted or the gate's reason."""
    d = gated.filter(F.col("action") == "delete").withColumn("ref", last_segment(F.col("path")))
    d = resolve_refs(d, devices)
    ok = F.col("passed") & F.col("device_pk").isNotNull()
    key = F.when(ok, F.col("device_pk").cast("string")).otherwise(F.concat(F.lit("#"), F.col("req_id").cast("string")))
    w = Window.partitionBy(ok, key).orderBy("ts", "req_id")
    outcome = (F.when(~F.col("passed"), F.col("gate_reason"))
               .when(F.col("device_pk").isNull(), F.lit("not_found"))
               .when(F.row_number().over(w) == 1, F.lit("deleted"))
               .otherwise(F.lit("already_deleted")))
    return d.select("req_id", "ts", "device_pk", outcome.alias("outcome"))


def cascade_device_delete(deleted_ids: DataFrame, devices: DataFrame, caps: DataFrame, commands: DataFrame,
                          events: DataFrame) -> dict[str, DataFrame]:
    """Tables without the deleted devices and every capability, command and event of them."""
    gone = deleted_ids.select(F.col("device_pk").alias("__gone")).distinct()
    return {
        "devices": devices.join(gone, devices.id == gone.__gone, "left_anti"),
        "device_capabilities": caps.join(gone, caps.device_id == gone.__gone, "left_anti"),
        "device_commands": commands.join(gone, commands.device_id == gone.__gone, "left_anti"),
        "system_events": events.join(gone, events.device_id == gone.__gone, "left_anti"),
    }


def delete_dimension(devices: DataFrame, location_ids: DataFrame, type_ids: DataFrame) -> DataFrame:
    """Remove locations (nulled on devices) and device types (refused while in use).

    ``location_ids`` and ``type_ids`` are one-column frames (``target_id``). One row per
    requested id: kind, target_id, removed, devices_affected.
    """
    loc_use = devices.groupBy(F.col("location_id").alias("target_id")).agg(F.count(F.lit(1)).alias("n"))
    type_use = devices.groupBy(F.col("device_type_id").alias("target_id")).agg(F.count(F.lit(1)).alias("n"))
    locs = location_ids.select("target_id").distinct().join(loc_use, "target_id", "left").select(
        F.lit("location").alias("kind"), "target_id", F.lit(True).alias("removed"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("devices_affected"))
    types = type_ids.select("target_id").distinct().join(type_use, "target_id", "left").select(
        F.lit("type").alias("kind"), "target_id", F.col("n").isNull().alias("removed"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("devices_affected"))
    return locs.unionByName(types)


def remove_locations(devices: DataFrame, location_ids: DataFrame) -> DataFrame:
    """Devices with a removed location set to NULL."""
    gone = location_ids.select(F.col("target_id").alias("__loc")).distinct()
    j = devices.join(gone, devices.location_id == gone.__loc, "left")
    return j.withColumn("location_id", F.when(F.col("__loc").isNull(), F.col("location_id"))).drop("__loc")
