"""Queries of the device API applied to the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import device_api as api
from ..operators import device_replay
from ..session import checkpoint_dir
from ..sources.runs import run_folder, write_table
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables


def _gated(t: Tables) -> DataFrame:
    return api.subscription_gate(api.device_route_rows(t.api_requests), t.users)


def classify_auth(spark: SparkSession, root: str) -> DataFrame:
    """Authentication outcome of every logged request."""
    return api.classify_auth(Tables(spark, root).api_requests)


def subscription_gate(spark: SparkSession, root: str) -> DataFrame:
    """Which device create, update and delete requests pass authentication and subscription."""
    g = _gated(Tables(spark, root))
    return g.select("req_id", "user_id", "passed", F.col("gate_reason").alias("reason"), "expires_at")


def admin_gate(spark: SparkSession, root: str) -> DataFrame:
    """Which requests would pass the administrator check."""
    t = Tables(spark, root)
    return api.admin_gate(t.api_requests, t.users)


def resolve_devices(spark: SparkSession, root: str) -> DataFrame:
    """Device references of request paths resolved to device ids."""
    t = Tables(spark, root)
    return api.resolve_devices(t.api_requests, t.devices)


def missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Required fields missing from device-create and webhook bodies."""
    return api.missing_fields(Tables(spark, root).api_requests)


def create_devices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Create verdicts with the new devices' type id, location and notes.

    Writes ``devices`` with the new ones below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "create-devices")
    created = device_replay.judge_requests(_gated(t).filter("action = 'create'"), t.devices)
    write_snapshot(spark, {"devices": device_replay.registry_afterwards(created, t.devices, t.device_types)}, out)
    c = api.create_devices(_gated(t), t.devices, t.device_types)
    return c.select("req_id", "device_id", "accepted", "reason", "device_type_id", "location_id", "user_notes")


def patch_devices(spark: SparkSession, root: str) -> DataFrame:
    """Devices touched by applied partial updates, with the resulting fields."""
    t = Tables(spark, root)
    return api.patch_devices(_gated(t), t.devices)


def delete_devices(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Delete verdicts per request.

    Writes ``devices``, ``device_capabilities``, ``device_commands`` and ``system_events`` without deleted devices as one
    version below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "delete-devices")
    verdicts = write_table(api.delete_devices(_gated(t), t.devices), out, "verdicts")
    write_snapshot(spark, api.cascade_device_delete(verdicts.filter("outcome = 'deleted'"), t.devices, t.device_capabilities,
                                                    t.device_commands, t.system_events), out)
    return verdicts.select("req_id", "device_pk", "outcome")


def delete_dimension(spark: SparkSession, root: str, location_ids: list[int] | None = None,
                     type_ids: list[int] | None = None) -> DataFrame:
    """Removal of the given locations and device types; by default of all that are in use or stored."""
    t = Tables(spark, root)
    ids = lambda wanted: spark.createDataFrame([(i,) for i in wanted], "target_id long")
    locations = (t.devices.filter("location_id is not null").select(F.col("location_id").alias("target_id"))
                 if location_ids is None else ids(location_ids))
    types = t.device_types.select(F.col("id").alias("target_id")) if type_ids is None else ids(type_ids)
    return api.delete_dimension(t.devices, locations, types)


def apply_device_requests(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The registry after every create, update and delete request was applied in order.

    Writes as one version below ``out`` (a new folder; by default one for this run): ``devices``, the
    ``verdicts`` of all requests, and the capabilities, commands and events of devices that remain.
    """
    t, out = Tables(spark, root), out or run_folder(spark, "device-requests")
    checkpoint_dir(spark)
    judged = device_replay.judge_requests(_gated(t), t.devices).checkpoint()
    gone = judged.filter("outcome = 'deleted' and birth is null").select("key").join(
        t.devices.select(F.col("device_id").alias("key"), F.col("id").alias("device_pk")), "key")
    tables = api.cascade_device_delete(gone, t.devices, t.device_capabilities, t.device_commands, t.system_events)
    tables["devices"] = device_replay.registry_afterwards(judged, t.devices, t.device_types)
    tables["verdicts"] = judged.select("req_id", "ts", "action", F.col("key").alias("device_id"), "outcome")
    return write_snapshot(spark, tables, out)["devices"]


# Reference SQL (DuckDB dialect) for the gates and reference resolution; tests compare with it.
CLASSIFY_AUTH_SQL = """
SELECT req_id,
       CASE WHEN "authorization" IS NULL THEN 'no_header'
            WHEN NOT starts_with("authorization", 'Bearer ') THEN 'bad_scheme'
            WHEN "authorization" = 'Bearer ' THEN 'empty_token'
            WHEN verify_error IS NULL THEN 'ok'
            WHEN contains(verify_error, 'expiré') THEN 'expired'
            WHEN contains(verify_error, 'invalide') THEN 'invalid'
            ELSE 'error' END AS outcome,
       CAST(CASE WHEN "authorization" IS NOT NULL AND starts_with("authorization", 'Bearer ')
                      AND "authorization" <> 'Bearer ' AND verify_error IS NULL THEN NULL
                 WHEN "authorization" IS NOT NULL AND starts_with("authorization", 'Bearer ')
                      AND "authorization" <> 'Bearer ' AND NOT contains(verify_error, 'expiré')
                      AND NOT contains(verify_error, 'invalide') THEN 500
                 ELSE 401 END AS INTEGER) AS status
FROM (SELECT DISTINCT req_id, "authorization", verify_error FROM api_requests)
"""

SUBSCRIPTION_GATE_SQL = """
SELECT r.req_id, r.user_id,
       CASE WHEN r.user_id IS NULL OR u.id IS NULL OR u.subscription_expires_at IS NULL
                 OR u.subscription_expires_at < r.ts THEN false ELSE true END AS passed,
       CASE WHEN r.user_id IS NULL THEN 'unauthenticated' WHEN u.id IS NULL THEN 'unknown_user'
            WHEN u.subscription_expires_at IS NULL THEN 'no_subscription'
            WHEN u.subscription_expires_at < r.ts THEN 'expired' END AS reason,
       u.subscription_expires_at AS expires_at
FROM (SELECT DISTINCT req_id, ts, method, path, user_id FROM api_requests) r
LEFT JOIN users u ON u.id = r.user_id
WHERE (r.method = 'POST' AND r.path = '/api/devices')
   OR (r.method IN ('PUT', 'DELETE') AND starts_with(r.path, '/api/devices/'))
"""

ADMIN_GATE_SQL = """
SELECT r.req_id, r.user_id, reason IS NULL AS passed, reason
FROM (SELECT r.req_id, r.user_id,
             CASE WHEN r.user_id IS NULL THEN 'unauthenticated' WHEN u.id IS NULL THEN 'unknown_user'
                  WHEN NOT coalesce(u.is_active, false) THEN 'inactive'
                  WHEN NOT coalesce(u.role = 'ADMIN', false) THEN 'not_admin' END AS reason
      FROM (SELECT DISTINCT req_id, user_id FROM api_requests) r LEFT JOIN users u ON u.id = r.user_id) r
"""

RESOLVE_DEVICES_SQL = """
WITH r AS (SELECT DISTINCT req_id, path, split_part(path, '/', -1) AS ref FROM api_requests
           WHERE starts_with(path, '/api/devices/') AND method IN ('GET', 'PUT', 'DELETE'))
SELECT r.req_id, r.ref, coalesce(a.id, b.id) AS device_pk, coalesce(a.id, b.id) IS NOT NULL AS found
FROM r
LEFT JOIN devices a ON regexp_full_match(r.ref, '[0-9]+') AND a.id = TRY_CAST(r.ref AS BIGINT)
LEFT JOIN devices b ON NOT regexp_full_match(r.ref, '[0-9]+') AND b.device_id = r.ref
"""
