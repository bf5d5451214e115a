"""Decoding of the raw HTTP request log into typed request rows.

Bodies are JSON or form-encoded. JSON is parsed into a VARIANT, which keeps each member's
type (needed for the "falsy" rules: numeric 0, false, empty string) and exact decimal
digits (needed for money). Form bodies become a string map. Both end up in ``fields``, a
map from top-level key to its value as text, and ``present``, the sorted list of keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.values import is_json_object, json_doc, member, member_text
from .tables import one_per_key

FORM_CONTENT_TYPE = "application/x-www-form-urlencoded"

# Routes whose last path segment is a parameter.
DEVICE_PREFIX = "/api/devices/"
VERIFY_EMAIL_PREFIX = "/api/auth/verify-email/"

NUMERIC_VARIANT = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def route_of(path: Column) -> Column:
    """Path with a trailing device reference or verification token replaced by a placeholder."""
    return (F.when(path.startswith(DEVICE_PREFIX) & (F.length(path) > len(DEVICE_PREFIX)),
                   F.regexp_replace(path, r"^/api/devices/[^/]+$", "/api/devices/:id"))
            .when(path.startswith(VERIFY_EMAIL_PREFIX) & (F.length(path) > len(VERIFY_EMAIL_PREFIX)),
                  F.regexp_replace(path, r"^/api/auth/verify-email/[^/]+$", "/api/auth/verify-email/:token"))
            .otherwise(path))


def last_segment(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def _form_pairs(body: Column) -> Column:
    pairs = F.filter(F.split(body, "&"), lambda p: p != "")
    return F.transform(pairs, lambda p: F.struct(
        F.try_url_decode(F.substring_index(p, "=", 1)).alias("k"),
        F.when(F.instr(p, "=") > 0, F.try_url_decode(F.regexp_extract(p, r"^[^=]*=(.*)$", 1)))
        .alias("v"),
        (F.instr(p, "=") > 0).alias("has_eq")))


def _form_valid(pairs: Column) -> Column:
    return F.forall(pairs, lambda x: x["has_eq"] & x["k"].isNotNull() & (x["k"] != "") & x["v"].isNotNull())


def _form_map(pairs: Column) -> Column:
    # The last occurrence of a repeated key wins, without relying on the session's map-key policy.
    indexed = F.transform(pairs, lambda x, i: F.struct(x["k"].alias("k"), x["v"].alias("v"), i.alias("i")))
    last = F.filter(indexed, lambda x: ~F.exists(indexed, lambda y: (y["k"] == x["k"]) & (y["i"] > x["i"])))
    return F.map_from_entries(F.transform(last, lambda x: F.struct(x["k"], x["v"])))


def decode_bodies(requests: DataFrame) -> DataFrame:
    """Add route, is_form, doc (VARIANT or NULL), body_ok, fields and present to request rows."""
    body = F.col("body")
    is_form = F.coalesce(F.col("content_type") == FORM_CONTENT_TYPE, F.lit(False))
    requests = requests.select("*", is_form.alias("is_form"),
                               F.when(~is_form, json_doc(body)).alias("__doc"))
    is_form = F.col("is_form")
    doc = F.col("__doc")
    pairs = _form_pairs(body)
    json_ok = is_json_object(body, doc)
    json_fields = F.try_variant_get(doc, "$", "map<string,string>")
    empty = F.create_map().cast("map<string,string>")
    form_ok = _form_valid(pairs)
    body_ok = (F.when(body.isNull(), F.lit(True))
               .when(is_form, F.coalesce(form_ok, F.lit(False)))
               .otherwise(json_ok))
    fields = (F.when(body.isNull(), empty)
              .when(is_form, F.when(form_ok, _form_map(pairs)).otherwise(empty))
              .otherwise(F.when(json_ok, json_fields).otherwise(empty)))
    out = requests.select("*", route_of(F.col("path")).alias("route"), F.when(json_ok, doc).alias("doc"),
                          body_ok.alias("body_ok"), fields.alias("fields")).drop("__doc")
    return out.withColumn("present", F.array_sort(F.map_keys(F.col("fields"))))


def field(key: str) -> Column:
    """Text value of a body field (NULL when absent or JSON null)."""
    return F.col("fields").getItem(key)


def has_field(key: str) -> Column:
    return F.array_contains(F.col("present"), key)


def field_falsy(key: str) -> Column:
    """True when a field is absent, null, an empty string, numeric zero or false (JavaScript truthiness)."""
    m = member(F.col("doc"), key)
    kind = F.schema_of_variant(m)
    text = member_text(F.col("doc"), key)
    json_falsy = (m.isNull() | F.is_variant_null(m)
                  | ((kind == "STRING") & (text == ""))
                  | ((kind.isin(*NUMERIC_VARIANT) | kind.startswith("DECIMAL")) & (text.try_cast("double") == 0))
                  | ((kind == "BOOLEAN") & (text == "false")))
    form_falsy = field(key).isNull() | (field(key) == "")
    return F.when(F.col("doc").isNotNull(), F.coalesce(json_falsy, F.lit(True))).otherwise(form_falsy)


REQUEST_COLUMNS = ("req_id", "ts", "ip", "method", "path", "authorization", "verify_error", "user_id",
                   "content_type", "body", "password_ok", "new_password_hash", "minted")


def request_rows(api_requests: DataFrame, *columns: str) -> DataFrame:
    """One row per logged request (copies logged twice are identical), projected to ``columns``."""
    return one_per_key(api_requests, *(columns or REQUEST_COLUMNS))


def decode_requests(api_requests: DataFrame) -> DataFrame:
    """One row per request: req_id, route, body_ok, fields, present."""
    rows = request_rows(api_requests, "req_id", "path", "content_type", "body")
    return decode_bodies(rows).select("req_id", "route", "body_ok", "fields", "present")


def undecodable(api_requests: DataFrame) -> DataFrame:
    """Quarantine: requests whose body is neither a JSON object nor valid form data."""
    rows = request_rows(api_requests, "req_id", "ts", "path", "content_type", "body")
    return decode_bodies(rows).filter(~F.col("body_ok")).select("req_id", "ts", "path", "content_type", "body")
