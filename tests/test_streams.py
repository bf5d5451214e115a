"""Streaming forms give the batch result, also when the feed arrives in several batches."""

import os

from pyspark.sql import functions as F

from fleetledger.plans import ledger as ledger_plans
from fleetledger.plans import registry as registry_plans
from fleetledger.plans import telemetry as telemetry_plans
from fleetledger.sources.tables import read_table
from fleetledger.streaming import discoveries, ledger, readings


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_readings_equals_batch(spark, sf0001):
    s = readings.stream_readings(spark, sf0001)
    acc = telemetry_plans.ingest_readings(spark, sf0001).filter("accepted")
    b = acc.groupBy("device_capability_id").agg(
        F.max_by(F.struct("value", "ts"), F.struct("ts", "msg_id")).alias("l"),
        F.count(F.lit(1)).alias("history_rows"), F.min("ts").alias("first_ts"))
    b = b.select("device_capability_id", F.col("l.value").alias("current_value"),
                 F.col("l.ts").alias("last_updated"), "history_rows", "first_ts")
    _same(s, b)


def test_stream_discoveries_equals_batch(spark, sf0001):
    s = discoveries.stream_discoveries(spark, sf0001)
    b = registry_plans.register_discoveries(spark, sf0001).drop("discovery_topic", "is_new")
    _same(s, b)


def _parts(df, key, n=3):
    """The rows in ``n`` parts by ascending key."""
    bounds = df.select(F.percentile_approx(key, [k / n for k in range(1, n)]).alias("q")).first()["q"]
    part = sum((F.col(key) > bound).cast("int") for bound in bounds)
    return [df.filter(part == k) for k in range(n)]


def test_stream_ledger_over_several_batches_and_a_restart_equals_batch(spark, sf0001, scratch):
    # The log arrives in files by time, so balances, expiries and spent references must be carried between batches.
    for name in ("users", "wallets", "transactions"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    parts = _parts(read_table(spark, sf0001, "api_requests"), "req_id", 4)
    arrive = lambda part: part.coalesce(1).write.mode("append").parquet(f"{scratch}/api_requests.parquet")
    for part in parts[:3]:
        arrive(part)
    base = f"{scratch}/run"
    ledger.run(spark, scratch, base, files_per_batch=1)
    assert len([p for p in os.listdir(f"{base}/verdicts") if p.startswith("batch=")]) == 3
    arrive(parts[3])
    arrive(parts[0])  # requests that were delivered before
    ledger.run(spark, scratch, base)
    found = spark.read.parquet(f"{base}/verdicts")
    _same(found.select(*ledger.VERDICT_COLUMNS), ledger_plans.replay_ledger(spark, sf0001))
    booked = spark.read.parquet(f"{base}/transactions")
    assert booked.count() == booked.select("id").distinct().count() == found.filter("accepted").count() > 0


def test_a_batch_of_readings_writes_only_what_it_changed(spark, sf0001, scratch):
    for name in ("devices", "device_capabilities"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    messages = read_table(spark, sf0001, "device_messages")
    one = messages.filter("kind = 'reading'").orderBy("msg_id").limit(20)
    for part in (messages, one):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/device_messages.parquet")
    readings.run(spark, scratch, f"{scratch}/run", files_per_batch=1)
    sizes = {r.batch: r["count"] for r in spark.read.parquet(f"{scratch}/run/state").groupBy("batch").count().collect()}
    assert sizes[0] > 0 and sizes.get(1, 0) == 0  # the second file repeats messages of the first


def test_references_that_share_a_bucket_are_told_apart(spark, sf0001, monkeypatch):
    monkeypatch.setattr(ledger, "BUCKETS", 2)
    found = ledger.stream_ledger(spark, sf0001)
    _same(found, ledger_plans.replay_ledger(spark, sf0001))
    assert found.filter("reason = 'duplicate_reference'").count() > 0
