"""Registry rules on hand-built rows (device keys and names are made up for the tests)."""

import datetime as dt


from fleetledger.operators import quality, registry
from fleetledger.sources.schemas import schema_of

T0 = dt.datetime(2024, 1, 1)
MSG = ("msg_id bigint, ts timestamp_ntz, topic string, kind string, device_id string, capability_code string, "
       "value string, quality string, device_name string, device_type_code string, ip_address string, "
       "mac_address string, firmware_version string, capabilities string")


def _disc(i, minutes, key, name, code, ip="10.0.0.1", mac=None):
    return (i, T0 + dt.timedelta(minutes=minutes), "t", "discovery", key, None, None, None, name, code, ip, mac,
            "v1", "{}")


def test_first_announcement_and_repeats(spark):
    msgs = spark.createDataFrame([
        _disc(1, 1, "new-a", "Lamp", "light"),
        _disc(2, 2, "new-b", "Plug", "plug", mac="AA-BB-CC-DD-EE-FF"),
        _disc(3, 3, "new-b", "Plug 2", "socket"),
        _disc(3, 3, "new-b", "Plug 2", "socket"),
        _disc(4, 4, "bad", "X", "light", ip="300.1.1.1"),
    ], MSG)
    devices = spark.createDataFrame([], schema_of("devices"))
    disc = registry.discoveries(msgs)
    out = {r.device_id: r for r in registry.register_discoveries(devices, disc, 3, True).collect()}
    assert set(out) == {"new-a", "new-b"}
    assert out["new-a"].last_seen is None and out["new-a"].location_id == 3
    assert out["new-b"].last_seen == T0 + dt.timedelta(minutes=3)
    assert out["new-b"].device_type_code == "plug" and out["new-b"].device_name == "Plug 2"
    assert out["new-b"].discovery_topic == "hearth/discovery/new-b"
    events = registry.discovery_events(disc).collect()
    assert sorted(e.msg_id for e in events) == [1, 2, 3]


def test_constraint_violations_reported(spark):
    rows = [(1, "k1", None, "light", None, None, None, None, None, None, "d", "c", "s", None, None, T0, None, None,
             None, None, None),
            (1, "k2", "n", "x" * 60, None, None, None, None, None, None, "d", "c", "s", None, None, T0, None, None,
             None, None, None)]
    devices = spark.createDataFrame(rows, schema_of("devices"))
    empty = {n: spark.createDataFrame([], schema_of(n)) for n in quality.NOT_NULL}
    empty["devices"] = devices
    found = {(r.rule, r.column_name) for r in quality.check_constraints(empty).collect()}
    assert ("not_null", "device_name") in found
    assert ("max_length", "device_type_code") in found
    assert ("unique", "id") in found
    assert ("unique", "device_id") not in found
