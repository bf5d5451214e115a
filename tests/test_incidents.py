"""Anomalies and command effects against plain loops over small made-up histories."""

import datetime as dt
import random
import statistics

import pytest

from fleetledger.operators import incidents

START = dt.datetime(2025, 1, 1)


def history(seed, n=400):
    rng = random.Random(seed)
    return [(k, k % 3, START + dt.timedelta(hours=rng.randrange(24 * 40)), rng.choice([20.0, 20.5, 21.0, 21.0, 90.0 if k % 9 == 0 else 20.0]))
            for k in range(n)]


def test_sensors_with_a_reading_a_day_cost_no_copies(spark, monkeypatch):
    monkeypatch.setattr(incidents, "CHUNK_ROWS", 1000)
    rows = [(100 * c + day, c, START + dt.timedelta(days=day), 20.0) for c in range(50) for day in range(100)]
    numbers = spark.createDataFrame(rows, "msg_id long, device_capability_id long, ts timestamp_ntz, value double")
    chunks = incidents._with_neighbours(numbers, 30)
    assert chunks.filter("own").count() == 5000 and chunks.count() <= 5000 + 5 * 30


@pytest.mark.parametrize("chunk_rows", [30, 47, 10_000])
def test_anomalies_equal_a_plain_loop(spark, monkeypatch, chunk_rows):
    monkeypatch.setattr(incidents, "CHUNK_ROWS", chunk_rows)
    rows = history(1)
    wanted = set()
    for capability in range(3):
        own = sorted((ts, msg_id, value) for msg_id, c, ts, value in rows if c == capability)
        for k, (_, msg_id, value) in enumerate(own):
            past = [v for *_, v in own[max(0, k - 30) : k]]
            if len(past) >= 10 and abs(value - statistics.fmean(past)) > max(3 * statistics.pstdev(past), 0.001):
                wanted.add(msg_id)
    numbers = spark.createDataFrame(rows, "msg_id long, device_capability_id long, ts timestamp_ntz, value double")
    assert {r.msg_id for r in incidents.anomalies(numbers).collect()} == wanted != set()


def test_next_reading_equals_a_plain_search(spark):
    rows = history(2, 60)
    commands = [(k, k % 4, START + dt.timedelta(hours=17 * k)) for k in range(60)]
    wanted = {k: min(((ts, m) for m, c, ts, _ in rows if c == capability and ts >= at), default=(None, None))[1]
              for k, capability, at in commands}
    found = incidents.next_readings(
        spark.createDataFrame(commands, "id long, device_capability_id long, ts timestamp_ntz"),
        spark.createDataFrame(rows, "msg_id long, device_capability_id long, ts timestamp_ntz, content double")).collect()
    assert {r.id: r.next and r.next.msg_id for r in found} == wanted and len(found) == 60
