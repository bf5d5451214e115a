"""What jobs write agrees with what they return."""

import pytest
from pyspark.sql import functions as F

from fleetledger.plans import accounts, device_api, ledger, registry, reports, telemetry
from fleetledger.sources.snapshots import read_snapshot
from fleetledger.sources.tables import Tables


def _ids(df, column="id"):
    return {row[0] for row in df.select(column).collect()}


def test_readings(spark, sf0001, scratch):
    verdicts = telemetry.ingest_readings(spark, sf0001, scratch)
    written = read_snapshot(spark, scratch)
    assert _ids(written["capability_history"], "msg_id") == _ids(verdicts.filter("accepted"), "msg_id")
    assert _ids(written["rejected_readings"], "msg_id") == _ids(verdicts.filter("not accepted"), "msg_id")
    for table, query, columns in (("device_capabilities", telemetry.current_values, ["id", "current_value", "last_updated"]),
                                  ("devices", telemetry.device_liveness, ["id", "last_seen", "is_online"])):
        wanted = query(spark, sf0001).select(columns)
        assert written[table].select(columns).exceptAll(wanted).count() == 0 and written[table].count() == wanted.count()


def test_retention_and_hourly_readings(spark, sf0001, scratch):
    kept = {r.table_name: r.rows_kept for r in telemetry.retention_cleanup(spark, sf0001, out=f"{scratch}/a").collect()}
    assert {name: df.count() for name, df in read_snapshot(spark, f"{scratch}/a").items()} == kept
    hourly = reports.rollup_readings(spark, sf0001, f"{scratch}/b")
    assert read_snapshot(spark, f"{scratch}/b")["hourly_readings"].count() == hourly.count() > 0


def test_devices(spark, sf0001, scratch):
    stored = Tables(spark, sf0001).devices
    after = registry.register_discoveries(spark, sf0001, f"{scratch}/a")
    written = read_snapshot(spark, f"{scratch}/a")["devices"]
    assert _ids(written, "device_id") == _ids(after, "device_id")
    assert written.agg(F.count_distinct("id")).first()[0] == written.count() and _ids(stored) <= _ids(written)
    new = _ids(device_api.create_devices(spark, sf0001, f"{scratch}/b").filter("accepted"), "device_id")
    assert _ids(read_snapshot(spark, f"{scratch}/b")["devices"], "device_id") == _ids(stored, "device_id") | new
    gone = _ids(device_api.delete_devices(spark, sf0001, f"{scratch}/c").filter("outcome = 'deleted'"), "device_pk")
    written = read_snapshot(spark, f"{scratch}/c")
    assert _ids(written["devices"]) == _ids(stored) - gone
    assert not any(_ids(written[name], "device_id") & gone for name in ("device_capabilities", "device_commands", "system_events"))


@pytest.mark.parametrize("job", [accounts.apply_logins, accounts.change_passwords, accounts.redeem_resets])
def test_users(spark, data_dir, scratch, job):
    root = f"{data_dir}/sf0.01"
    stored = Tables(spark, root).users
    changed = _ids(job(spark, root, scratch).filter("accepted"), "user_id")
    written = read_snapshot(spark, scratch)["users"]
    column = "last_login" if job is accounts.apply_logins else "password_hash"
    differs = stored.select("id", F.col(column).alias("old")).join(written, "id").filter(~F.col("old").eqNullSafe(F.col(column)))
    assert written.count() == stored.count() and _ids(differs) == changed != set()


def test_erased_accounts_and_unreadable_requests(spark, data_dir, scratch):
    root = f"{data_dir}/sf0.01"
    gone = _ids(accounts.erase_accounts(spark, root, f"{scratch}/a").filter("accepted"), "user_id")
    written, stored = read_snapshot(spark, f"{scratch}/a"), Tables(spark, root)
    assert gone and _ids(written["users"]) == _ids(stored.users) - gone
    assert _ids(written["wallets"], "user_id") == _ids(stored.wallets, "user_id") - gone
    assert _ids(written["transactions"], "wallet_id") <= _ids(written["wallets"])
    unreadable = _ids(ledger.decode_requests(spark, root, f"{scratch}/b").filter("not body_ok"), "req_id")
    assert _ids(read_snapshot(spark, f"{scratch}/b")["undecodable_requests"], "req_id") == unreadable != set()
