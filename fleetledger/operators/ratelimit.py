"""Per-client rate limits on the account API.

A window opens at a client's first hit and lasts 15 minutes; hits beyond the limit inside
it are refused, and refused hits still count. Because each window is anchored at the hit
that opened it, this is an ordered fold per (ip, limiter), not a tumbling ``window()``.
The batch form streams each key's hits through ``mapInPandas`` over hash-partitioned,
sorted partitions (constant memory per key); ``streaming.limits`` has the streaming form.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import from_micros, micros
from ..sources.requests import request_rows

WINDOW_MICROS = 15 * 60 * 1_000_000
LIMITS = {"strict": 50, "general": 100}
# (method, path or path prefix, limiter); a trailing '/' marks a prefix.
LIMITED_ROUTES = (
    ("POST", "/api/auth/login", "strict"),
    ("PATCH", "/api/auth/password", "strict"),
    ("DELETE", "/api/auth/account", "strict"),
    ("POST", "/api/auth/register", "general"),
    ("POST", "/api/auth/forgot-password", "general"),
    ("POST", "/api/auth/reset-password", "general"),
    ("GET", "/api/auth/verify-email/", "general"),
    ("POST", "/api/auth/refresh-token", "general"),
    ("POST", "/api/auth/generate-otp", "general"),
    ("POST", "/api/auth/verify-otp", "general"),
    ("PATCH", "/api/auth/profile", "general"),
)


def limiter_of_route() -> Column:
    """Name of the limiter that counts a request; NULL if none does."""
    limiter = None
    for method, path, name in LIMITED_ROUTES:
        match = F.col("path").startswith(path) if path.endswith("/") else (F.col("path") == path)
        cond = (F.col("method") == method) & match
        limiter = F.when(cond, F.lit(name)) if limiter is None else limiter.when(cond, F.lit(name))
    return limiter


def limited_hits(api_requests: DataFrame) -> DataFrame:
    """Hits of rate-limited routes: req_id, ts, ip, limiter."""
    r = request_rows(api_requests, "req_id", "ts", "ip", "method", "path")
    return r.withColumn("limiter", limiter_of_route()).filter(F.col("limiter").isNotNull()).select("req_id", "ts", "ip",
                                                                                      "limiter")


def fold_hits(pdf: pd.DataFrame, state: tuple | None, limits: dict | None = None) -> tuple[pd.DataFrame, tuple | None]:
    """Apply sorted hits of one or more keys; ``state`` is (key, window_start_us, count)."""
    limits_by_name = limits or LIMITS
    n = len(pdf)
    starts = [0] * n
    hit_no = [0] * n
    refused = [False] * n
    keys = list(zip(pdf["ip"].tolist(), pdf["limiter"].tolist()))
    ts = pdf["ts_us"].tolist()
    limits = [limits_by_name[k[1]] for k in keys]
    cur_key, start, count = state if state else (None, None, 0)
    for i in range(n):
        if keys[i] != cur_key:
            cur_key, start, count = keys[i], None, 0
        t = ts[i]
        if start is None or t >= start + WINDOW_MICROS:
            start, count = t, 0
        count += 1
        starts[i] = start
        hit_no[i] = count
        refused[i] = count > limits[i]
    out = pd.DataFrame({"req_id": pdf["req_id"], "ip": pdf["ip"], "limiter": pdf["limiter"],
                        "window_start_us": starts, "hit_no": hit_no, "refused": refused})
    return out, (cur_key, start, count)


OUT_SCHEMA = "req_id long, ip string, limiter string, window_start_us long, hit_no long, refused boolean"


def _fold_partition(limits: dict):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        state = None
        for pdf in batches:
            out, state = fold_hits(pdf, state, limits)
            yield out
    return fold


def rate_limit(hits: DataFrame, limits: dict | None = None) -> DataFrame:
    """One row per limited hit: req_id, ip, limiter, window_start, hit_no, refused."""
    limits = dict(limits or LIMITS)
    n = int(hits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prepared = hits.select("req_id", "ip", "limiter", micros(F.col("ts")).alias("ts_us"))
    ordered = prepared.repartition(n, "ip", "limiter").sortWithinPartitions("ip", "limiter", "ts_us", "req_id")
    folded = ordered.mapInPandas(_fold_partition(limits), OUT_SCHEMA)
    return folded.select("req_id", "ip", "limiter", from_micros(F.col("window_start_us")).alias("window_start"),
                         "hit_no", "refused")
