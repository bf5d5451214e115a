"""Jobs that write tables: what they return, and what stands in the written tables afterwards."""

import datetime as dt

from pyspark.sql import functions as F

from fleetledger.operators import sessions
from fleetledger.operators.migration import dumped_history
from fleetledger.plans import ledger, migration, registry
from fleetledger.sources.dump import text_lines

HEADER = 'COPY public.capability_history (device_capability_id, id, value, "timestamp", quality, source) FROM stdin;'
# Made-up dump lines, some of them deliberately damaged, with the problem that each must be given.
DUMP = [
    ("-- a dump", "outside"),
    ("1\t1\tx\t2024-01-01 00:00:00\tgood\tmqtt", "outside"),
    (HEADER, "outside"),
    ("7\t1\ta\\tb\\\\n\\n\t2024-01-01 10:00:00.5\t\\N\t", None),
    ("7\t1\tlater\t2024-01-02 10:00:00\tgood\tmqtt", "duplicate_id"),
    ("7\t2\t\\N\t2024-01-02 10:00:00\tgood\tmqtt", "null_value"),
    ("7\t2\t5\t2024-02-30 10:00:00\tgood\tmqtt", "bad_time"),
    ("7\t2\t5\t2024-02-03\tgood\tmqtt", "bad_time"),
    ("7\t99999999999999999999\t5\t2024-02-03 10:00:00\tgood\tmqtt", "bad_id"),
    ("\\N\t2\t5\t2024-02-03 10:00:00\tgood\tmqtt", "bad_id"),
    ("7\t2\t5", "field_count"),
    ("", "field_count"),
    ("7\t2\t\t2024-02-03 10:00:00\tgood\tmqtt", None),
    ("\\.", "outside"),
    ("7\t3\t5\t2024-02-03 10:00:00\tgood\tmqtt", "outside"),
    ("COPY public.capability_history (id, device_capability_id, timestamp, value) FROM stdin;", "outside"),
    ("3\t8\t2024-02-03 10:00:00\tcut off here", None),
]


def test_history_lines_get_their_first_problem(spark):
    lines = spark.createDataFrame([(70000 * k, line) for k, (line, _) in enumerate(DUMP)], "line_no long, line string")
    found = {r.line_no // 70000: r for r in dumped_history(lines).collect()}
    assert {k: r.problem for k, r in found.items()} == {k: p for k, (_, p) in enumerate(DUMP) if p != "outside"}
    first, last = found[3], found[16]
    assert (first.id, first.device_capability_id, first.value, first.quality, first.source) == (1, 7, "a\tb\\n\n", None, "")
    assert first.timestamp == dt.datetime(2024, 1, 1, 10, 0, 0, 500000) and found[4].value is None
    assert (last.id, last.device_capability_id, last.value, last.source) == (3, 8, "cut off here", None)
    assert dumped_history(lines.limit(0)).count() == 0


def test_dump_in_a_text_file(spark, scratch):
    with open(f"{scratch}/dump.sql", "w") as file:
        file.write("\n".join(line for line, _ in DUMP))
    assert dumped_history(text_lines(spark, f"{scratch}/dump.sql")).filter("problem is null").count() == 3


def test_import_sets_bad_lines_aside(spark, sf0001, scratch):
    verdicts = migration.import_history(spark, sf0001, f"{scratch}/run")
    sound = spark.read.parquet(f"{scratch}/run/capability_history.parquet").count()
    assert sound == verdicts.filter("problem is null").count() > 0
    assert sound + spark.read.text(f"{scratch}/run/rejected").count() == verdicts.count()
    assert migration.load_dump(spark, sf0001).filter("id is null or type_code is null").count() == 0


def test_settled_wallets_agree_with_the_written_tables(spark, sf0001, scratch):
    settled = ledger.settle_wallets(spark, sf0001, f"{scratch}/run").cache()
    written = lambda name: spark.read.parquet(f"{scratch}/run/{name}.parquet")
    stored = written("wallets").select(F.col("id").alias("wallet_id"), "balance")
    assert settled.join(stored, "wallet_id").filter("closing <=> balance").count() == settled.count() == stored.count()
    accepted = ledger.replay_ledger(spark, sf0001).filter("accepted").count()
    assert settled.agg(F.sum("accepted")).first()[0] == written("transactions").count() == accepted > 0
    paid = ledger.subscription_periods(spark, sf0001).join(written("users"), F.col("user_id") == F.col("id"))
    assert paid.count() > 0 and paid.filter("not (final_expiry <=> subscription_expires_at)").count() == 0


def test_presence(spark):
    at = lambda minute, second=0: dt.datetime(2025, 5, 1, 12, minute, second)
    devices = spark.createDataFrame([(1, "a", False), (2, "b", True), (3, "c", True)], "id long, device_id string, is_online boolean")
    sent = [("a", 1, at(0)), ("a", 2, at(1)), ("a", 3, at(29)), ("b", 4, at(0)), ("b", 4, at(0)), ("unknown", 5, at(0))]
    messages = spark.createDataFrame(sent, "device_id string, msg_id long, ts timestamp_ntz")
    found = sessions.sessions(sessions.activity(messages), 120)
    now = F.lit("2025-05-01 12:30:00").cast("timestamp_ntz")
    rows = {r.id: tuple(r)[2:] for r in sessions.presence(devices, found, now).collect()}
    assert rows == {1: (at(29), True, 1, 240.0), 2: (at(0), False, 1, 120.0), 3: (None, True, 0, 0.0)}
    events = sessions.disconnection_events(devices, found, now).select("device_id", "timestamp").collect()
    assert sorted(map(tuple, events)) == [(1, at(3)), (2, at(2))]


def test_timeout_setting(spark):
    stored = lambda value: spark.createDataFrame([(1, sessions.TIMEOUT_KEY, value)], "id long, setting_key string, setting_value string")
    values = {" 300 ": 300, "0": 120, "-5": 120, "soon": 120, None: 120, "99999999999": 120}
    assert {v: sessions.timeout_setting(stored(v)) for v in values} == values


def test_presence_job_writes_every_device(spark, sf0001, scratch):
    state = registry.track_presence(spark, sf0001, out=f"{scratch}/run")
    devices = spark.read.parquet(f"{scratch}/run/devices.parquet")
    assert devices.count() == state.count() > 0
    events = spark.read.parquet(f"{scratch}/run/disconnections.parquet").count()
    assert events == state.agg(F.sum("disconnections")).first()[0] > 0
