"""Reports over stored history: monthly books, command outcomes, hourly readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import incidents, telemetry
from ..sources.runs import run_folder
from ..sources.snapshots import write_snapshot
from ..sources.tables import Tables


def monthly_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Money paid in, paid out, earned from subscriptions and still owed to users, month by month.

    Months without transactions are listed too. The running sum sees one row per month.
    """
    amount = lambda kind, sign=1: F.sum(F.when(F.col("type") == kind, sign * F.col("amount")))
    months = (Tables(spark, root).transactions
              .filter((F.col("status") == "COMPLETED") & F.col("type").isin("DEPOSIT", "WITHDRAWAL", "SUBSCRIPTION_PAYMENT"))
              .groupBy(F.trunc("created_at", "month").alias("month"))
              .agg(amount("DEPOSIT").alias("deposits"), amount("WITHDRAWAL", -1).alias("withdrawals"),
                   amount("SUBSCRIPTION_PAYMENT").alias("subscriptions"),
                   F.count_distinct(F.when(F.col("type") == "SUBSCRIPTION_PAYMENT", F.col("wallet_id"))).alias("payers")))
    calendar = months.agg(F.min("month").alias("first"), F.max("month").alias("last")).filter("first is not null").select(
        F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    money = lambda column: F.coalesce(column, F.lit(0)).cast("decimal(25,2)")
    filled = calendar.join(months, "month", "left").select(
        "month", *(money(F.col(c)).alias(c) for c in ("deposits", "withdrawals", "subscriptions")),
        F.coalesce("payers", F.lit(0)).alias("payers"))
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("owed", money(F.sum(F.expr("deposits - withdrawals - subscriptions")).over(so_far)))


MONTHLY_ACCOUNTS_SQL = """
WITH t AS (SELECT *, CAST(date_trunc('month', created_at) AS DATE) AS month FROM transactions
           WHERE status = 'COMPLETED' AND type IN ('DEPOSIT', 'WITHDRAWAL', 'SUBSCRIPTION_PAYMENT')),
calendar AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM t),
sums AS (SELECT c.month, coalesce(sum(amount) FILTER (type = 'DEPOSIT'), 0) AS deposits,
                coalesce(-sum(amount) FILTER (type = 'WITHDRAWAL'), 0) AS withdrawals,
                coalesce(sum(amount) FILTER (type = 'SUBSCRIPTION_PAYMENT'), 0) AS subscriptions,
                count(DISTINCT wallet_id) FILTER (type = 'SUBSCRIPTION_PAYMENT') AS payers
         FROM calendar c LEFT JOIN t USING (month) GROUP BY c.month)
SELECT *, sum(deposits - withdrawals - subscriptions) OVER (ORDER BY month) AS owed FROM sums
"""


def device_command_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """How often each device acknowledges each command, and how fast."""
    status = lambda name: F.count_if(F.col("status") == name)
    seconds = F.expr("(unix_micros(cast(response_received_at as timestamp)) - unix_micros(cast(sent_at as timestamp))) / 1e6")
    measured = F.when((F.col("status") == "acknowledged") & (seconds >= 0), seconds)
    sums = (Tables(spark, root).device_commands.withColumn("latency", measured).groupBy("device_id", "command_name")
            .agg(F.count("*").alias("commands"), status("acknowledged").alias("acknowledged"),
                 status("failed").alias("failed"), status("timeout").alias("timed_out"),
                 F.avg("latency").alias("avg_latency"),
                 F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY latency)").alias("p95_latency"),
                 F.max("latency").alias("max_latency")))
    return sums.select("device_id", "command_name", "commands", "acknowledged", "failed", "timed_out",
                       F.expr("try_divide(failed + timed_out, acknowledged + failed + timed_out)").alias("failure_rate"),
                       "avg_latency", "p95_latency", "max_latency")


DEVICE_COMMAND_OUTCOMES_SQL = """
WITH c AS (SELECT *, CASE WHEN status = 'acknowledged' AND response_received_at >= sent_at
                          THEN date_diff('microsecond', sent_at, response_received_at) / 1e6 END AS latency
           FROM device_commands),
s AS (SELECT device_id, command_name, count(*) AS commands,
             count(*) FILTER (status = 'acknowledged') AS acknowledged, count(*) FILTER (status = 'failed') AS failed,
             count(*) FILTER (status = 'timeout') AS timed_out, avg(latency) AS avg_latency,
             quantile_disc(latency, 0.95) AS p95_latency, max(latency) AS max_latency
      FROM c GROUP BY ALL)
SELECT device_id, command_name, commands, acknowledged, failed, timed_out,
       (failed + timed_out) / nullif(acknowledged + failed + timed_out, 0) AS failure_rate,
       avg_latency, p95_latency, max_latency
FROM s
"""


def rollup_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly summary of each capability's accepted readings, kept after old history is deleted.

    Writes it as the table ``hourly_readings`` below ``out`` (a new folder; by default one for this run).
    """
    t, out = Tables(spark, root), out or run_folder(spark, "rollup-readings")
    accepted = telemetry.accepted_readings(telemetry.reading_verdicts(t.device_messages, t.devices, t.device_capabilities))
    decoded = telemetry.decode_readings(accepted, t.device_capabilities, t.capability_types)
    number = F.coalesce(F.col("as_bool").cast("double"), F.col("as_long").cast("double"), F.col("as_double"))
    finite = F.when(~F.isnan(number) & (F.abs(number) != float("inf")), number)
    hourly = (decoded.withColumn("number", finite)
              .groupBy("device_capability_id", F.date_trunc("hour", "ts").cast("timestamp_ntz").alias("hour"))
              .agg(F.count("*").alias("readings"), F.count("number").alias("numbers"), F.min("number").alias("min_value"),
                   F.max("number").alias("max_value"), F.avg("number").alias("avg_value"),
                   F.max(F.when(F.col("number").isNotNull(), F.struct("ts", "msg_id", "number")))["number"].alias("last_value")))
    return write_snapshot(spark, {"hourly_readings": hourly}, out)["hourly_readings"]


def _decoded_readings(t: Tables) -> DataFrame:
    accepted = telemetry.accepted_readings(telemetry.reading_verdicts(t.device_messages, t.devices, t.device_capabilities))
    return telemetry.decode_readings(accepted, t.device_capabilities, t.capability_types)


def detect_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Readings that break sharply with the same sensor's recent values."""
    number = F.coalesce(F.col("as_long").cast("double"), F.col("as_double"))
    numbers = _decoded_readings(Tables(spark, root)).select("msg_id", "device_capability_id", "ts", number.alias("value"))
    return incidents.anomalies(numbers.filter(~F.isnan("value") & (F.abs("value") != float("inf"))))


def confirm_commands(spark: SparkSession, root: str) -> DataFrame:
    """Whether the next reading after an acknowledged command shows the commanded value."""
    t = Tables(spark, root)
    content = F.struct("decoded", "as_bool", "as_long", "as_double", "as_text").alias("content")
    targets = t.device_capabilities.groupBy("device_id", "capability_code").agg(F.min("id").alias("device_capability_id"))
    commands = (t.device_commands.filter("status = 'acknowledged' and response_received_at is not null")
                .join(targets, ["device_id", "capability_code"])
                .select("id", "device_capability_id", F.col("response_received_at").alias("ts"), F.col("command_value").alias("value")))
    commands = telemetry.decode_readings(commands, t.device_capabilities, t.capability_types).select(
        "id", "device_capability_id", "ts", content.alias("wanted"))
    readings = _decoded_readings(t).select("device_capability_id", "ts", "msg_id", content)
    seconds = F.expr("(unix_micros(cast(next.ts as timestamp)) - unix_micros(cast(ts as timestamp))) / 1e6")
    equal = F.col("wanted.decoded") & F.col("next.content.decoded") & F.col("wanted").eqNullSafe(F.col("next.content"))
    return incidents.next_readings(commands, readings).select(
        "id", "device_capability_id", F.col("next.msg_id").alias("msg_id"), seconds.alias("delay_seconds"),
        F.when(F.col("next").isNotNull(), equal).alias("reached"))
