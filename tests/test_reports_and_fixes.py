"""Reports against reference SQL, and hand-built cases of value, address and stream rules."""

import os

from helpers import duck, duck_rows, spark_rows
from pyspark.sql import functions as F

from fleetledger.functions.addresses import ip_valid
from fleetledger.functions.values import envelope_value
from fleetledger.plans import reports, telemetry
from fleetledger.streaming.readings import stream_readings


def test_reports_equal_reference_sql(spark, sf001):
    con = duck(sf001)
    for query, sql in ((reports.monthly_accounts, reports.MONTHLY_ACCOUNTS_SQL),
                       (reports.device_command_outcomes, reports.DEVICE_COMMAND_OUTCOMES_SQL)):
        result = query(spark, sf001)
        assert spark_rows(result) == duck_rows(con, sql, result.columns)


def test_rollup_holds_every_accepted_reading(spark, sf0001):
    total = reports.rollup_readings(spark, sf0001).agg(F.sum("readings"), F.max(F.col("numbers") - F.col("readings"))).first()
    assert total[0] == telemetry.decode_readings(spark, sf0001).count() and total[1] <= 0


def test_numbers_in_envelopes_stay_as_written(spark):
    raws = ['{"value": 24.0}', '{"value":34902.70,"a":1}', '{"value":"7.10"}', '{"value":true}', '{"value":-1e3}', "12.50", '{"a":1}']
    rows = spark.createDataFrame([(r,) for r in raws], "raw string").select(envelope_value("raw")).collect()
    assert [r[0] for r in rows] == ["24.0", "34902.70", "7.10", "true", "-1e3", "12.50", '{"a":1}']


def test_addresses(spark):
    cases = {"10.0.0.1": True, "10.0.0.1\n": False, "10.0.0.256": False, "::ffff:10.0.0.1": True, "::ffff:10.0.0.300": False,
             "1:2:3:4:5:6:7.8.9.1": True, "1:2:3:4:5:6:7:7.8.9.1": False, "::1": True, "fe80::1\n": False, "": False, None: None}
    rows = spark.createDataFrame([(k,) for k in cases], "ip string").select("ip", ip_valid("ip").alias("ok")).collect()
    assert {r.ip: r.ok for r in rows} == cases


def test_streams_read_tables_stored_as_folders(spark, sf0001, scratch):
    for name in ("devices", "device_capabilities", "device_messages"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    assert spark_rows(stream_readings(spark, scratch)) == spark_rows(stream_readings(spark, sf0001)) != []
