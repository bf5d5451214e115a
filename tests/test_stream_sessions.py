"""Online sessions, batch and stream, against a plain loop. The messages are made up for the test."""

import datetime as dt
import random

from fleetledger.operators import sessions
from fleetledger.sources.schemas import schema_of
from fleetledger.streaming import sessions as stream

TIMEOUT = 120


def _plain(messages):
    found = []
    for device in {m["device_id"] for m in messages}:
        own = sorted({(m["ts"], m["msg_id"]) for m in messages if m["device_id"] == device})
        for at, _ in own:
            if found and found[-1][0] == device and at - found[-1][2] <= dt.timedelta(seconds=TIMEOUT):
                found[-1][2:] = at, found[-1][3] + 1
            else:
                found.append([device, at, at, 1])
    return {(*s, s[2] + dt.timedelta(seconds=TIMEOUT)) for s in found}


def test_late_messages_join_sessions(spark, scratch):
    rng, start = random.Random(3), dt.datetime(2025, 4, 1)
    messages = []
    for msg_id in range(1500):
        seconds = rng.choice([rng.randint(0, 90_000), 60 * rng.randint(0, 1500), rng.randint(0, 3000)])
        at = start + dt.timedelta(seconds=seconds, microseconds=rng.choice([0, 0, 1, 999_999]))
        messages += [{"msg_id": msg_id, "device_id": rng.choice(["a", "a", "a", "b", " b"]), "ts": at}] * rng.choice([1, 1, 2])
    rng.shuffle(messages)
    schema = schema_of("device_messages")
    rows = [tuple(m.get(name) for name in schema.names) for m in messages]
    arrive = lambda some: spark.createDataFrame(some, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/device_messages.parquet")
    result = lambda df: {tuple(r) for r in df.collect()}
    for k in range(2):
        arrive(rows[k::3])
    stream.run(spark, scratch, f"{scratch}/run", TIMEOUT, files_per_batch=1)
    before = result(stream.found(spark, f"{scratch}/run", TIMEOUT))
    assert before == _plain(messages[0::3] + messages[1::3])
    arrive(rows[2::3])
    stream.run(spark, scratch, f"{scratch}/run", TIMEOUT)  # goes on where the first run stopped
    after = result(stream.found(spark, f"{scratch}/run", TIMEOUT))
    assert after == _plain(messages) == result(sessions.sessions(sessions.activity(spark.createDataFrame(rows, schema)), TIMEOUT))
    assert {end for *_, end in before} - {end for *_, end in after}  # disconnections that late messages took back
