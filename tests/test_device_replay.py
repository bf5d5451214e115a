"""Device requests in order, against a plain loop. All devices are made up for the tests."""

import datetime as dt
import json
import random

from fleetledger.operators.device_api import DEVICE_CREATE_REQUIRED
from fleetledger.plans.device_api import apply_device_requests
from fleetledger.sources.schemas import schema_of
from fleetledger.sources.snapshots import read_snapshot

T0 = dt.datetime(2025, 4, 1, 8)
KEYS = ["lamp", "plug", "door", "7", "new-1", "new-2"]  # the first four are stored, with ids 1 to 4


def _log(rng, count):
    log = []
    for req_id in range(count):
        action = rng.choice(["POST", "POST", "PUT", "PUT", "DELETE"])
        key = rng.choice(KEYS)
        body = {"device_name": f"name {req_id}"} if action == "PUT" else {}
        if action == "PUT" and rng.random() < 0.3:
            body = {"user_notes": rng.choice([None, "", f"note {req_id}"])}
        if action == "POST":
            body = {name: f"{name} {req_id}" for name in DEVICE_CREATE_REQUIRED} | {"device_id": key, "device_type_code": rng.choice(["lamp", "odd"])}
            if rng.random() < 0.1:
                body["device_name"] = ""
        ref = rng.choice([key, key, str(rng.randint(1, 5))])
        log.append({"req_id": req_id, "ts": T0 + dt.timedelta(minutes=req_id // 2), "method": action, "key": key, "ref": ref, "body": body,
                    "user": rng.choice(["paid"] * 9 + ["late", None])})
    return log


def plain_devices(log):
    """``{key: fields}`` after one request after another, and the outcome of each."""
    devices = {key: {"id": k + 1, "name": f"N{k}", "notes": None, "born": None} for k, key in enumerate(KEYS[:4])}
    outcomes = {}
    for r in log:
        if r["user"] != "paid":
            outcomes[r["req_id"]] = "expired" if r["user"] else "unauthenticated"
        elif r["method"] == "POST":
            if not r["body"]["device_name"]:
                outcomes[r["req_id"]] = "missing_fields"
            elif r["key"] in devices:
                outcomes[r["req_id"]] = "conflict"
            else:
                devices[r["key"]] = {"id": None, "name": r["body"]["device_name"], "notes": None, "born": r["req_id"]}
                outcomes[r["req_id"]] = "created"
        else:
            wanted = [key for key, d in devices.items() if (str(d["id"]) == r["ref"] if r["ref"].isdigit() else key == r["ref"])]
            outcomes[r["req_id"]] = {"PUT": "updated", "DELETE": "deleted"}[r["method"]] if wanted else "not_found"
            for key in wanted:
                if r["method"] == "DELETE":
                    del devices[key]
                else:
                    devices[key]["name"] = r["body"].get("device_name", devices[key]["name"])
                    devices[key]["notes"] = r["body"].get("user_notes", devices[key]["notes"])
    return devices, outcomes


def _write(spark, root, name, rows):
    """Rows with the given fields; all others are NULL."""
    schema = schema_of(name)
    spark.createDataFrame([tuple(row.get(column) for column in schema.names) for row in rows], schema).write.parquet(f"{root}/{name}.parquet")


def test_random_requests_equal_a_plain_loop(spark, scratch):
    reborn = 0
    for seed in range(2):
        log, root = _log(random.Random(seed), 160), f"{scratch}/{seed}"
        _write(spark, root, "api_requests", [
            {"req_id": r["req_id"], "ts": r["ts"], "ip": "10.0.0.1", "method": r["method"], "user_id": r["user"], "body": json.dumps(r["body"]),
             "path": "/api/devices" if r["method"] == "POST" else f"/api/devices/{r['ref']}"} for r in log])
        _write(spark, root, "users", [{"id": "paid", "email": "p", "subscription_expires_at": T0 + dt.timedelta(days=90)},
                                      {"id": "late", "email": "l", "subscription_expires_at": T0 - dt.timedelta(days=1)}])
        _write(spark, root, "devices", [{"id": k + 1, "device_id": key, "device_name": f"N{k}"} for k, key in enumerate(KEYS[:4])])
        _write(spark, root, "device_types", [{"id": 9, "type_code": "lamp", "name": "Lamp"}])
        for name in ("device_capabilities", "device_commands", "system_events"):
            _write(spark, root, name, [{"id": k, "device_id": k} for k in range(1, 6)] + [{"id": 6}])
        found = apply_device_requests(spark, root, f"{root}/out").collect()
        devices, outcomes = plain_devices(log)
        assert {r.device_id: (r.device_name, r.user_notes) for r in found} == {key: (d["name"], d["notes"]) for key, d in devices.items()}
        new = sorted((d["born"], key) for key, d in devices.items() if d["born"] is not None)
        wanted_ids = {key: d["id"] for key, d in devices.items() if d["id"]} | {key: 5 + k for k, (_, key) in enumerate(new)}
        assert {r.device_id: r.id for r in found} == wanted_ids
        written = read_snapshot(spark, f"{root}/out")
        assert {r.req_id: r.outcome for r in written["verdicts"].collect()} == outcomes
        kept = {d["id"] for d in devices.values()} | {5, None}
        for name in ("device_capabilities", "device_commands", "system_events"):
            assert {r.device_id for r in written[name].collect()} == {k for k in (1, 2, 3, 4, 5, None) if k in kept}
        reborn += len({key for _, key in new} & set(KEYS[:4]))
    assert reborn
