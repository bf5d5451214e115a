"""The streaming rate limiter gives the windows of the batch form, for any order and any cut into batches."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fleetledger.operators import ratelimit
from fleetledger.sources.schemas import schema_of
from fleetledger.sources.tables import read_table
from fleetledger.streaming import limits


def _batch_windows(api_requests):
    hits = ratelimit.limited_hits(api_requests)
    judged = ratelimit.rate_limit(hits).join(hits.select("req_id", "ts"), "req_id")
    return judged.groupBy("ip", "limiter", "window_start").agg(
        F.count("*").alias("hits"), F.count_if("refused").alias("refused"), F.max("ts").alias("last_hit"))


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_late_requests_in_several_batches_and_a_restart(spark, scratch):
    rng, start = random.Random(1), dt.datetime(2025, 4, 1)
    rows = []
    for req_id in range(900):  # made-up requests; one client is busy
        at = start + dt.timedelta(minutes=rng.choice([rng.randint(0, 600), rng.randint(100, 110), rng.randint(101, 104), rng.randint(101, 104), 15 * rng.randint(0, 9)]))
        row = {"req_id": req_id, "ts": at, "ip": rng.choice(["a", "a", "b"]), "method": "POST", "path": rng.choice(["/api/auth/login", "/api/auth/register", "/x"])}
        rows += [tuple(row.get(name) for name in schema_of("api_requests").names)] * rng.choice([1, 1, 2])
    rng.shuffle(rows)
    table, root = f"{scratch}/api_requests.parquet", scratch
    write = lambda some: spark.createDataFrame(some, schema_of("api_requests")).coalesce(1).write.mode("append").parquet(table)
    for k in range(3):
        write(rows[k::4])
    limits.run(spark, root, f"{scratch}/run", files_per_batch=1)
    _same(limits.windows(spark, f"{scratch}/run"), _batch_windows(spark.read.parquet(table)))
    write(rows[3::4])
    limits.run(spark, root, f"{scratch}/run")  # goes on where the first run stopped
    limits.run(spark, root, f"{scratch}/run")
    found = limits.windows(spark, f"{scratch}/run")
    _same(found, _batch_windows(spark.read.parquet(table)))
    assert found.filter("refused > 0").count()


def test_whole_log_equals_batch(spark, sf0001):
    _same(limits.stream_rate_limit(spark, sf0001), _batch_windows(read_table(spark, sf0001, "api_requests")))
