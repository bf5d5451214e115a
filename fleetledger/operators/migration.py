"""Sensor history of older installations, from database dumps to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.dump import block_rows, field

WHOLE_NUMBER = r"\A[+-]?[0-9]+\z"
DUMP_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def dumped_history(lines: DataFrame) -> DataFrame:
    """One row per history line of the dumps, typed, or with the first ``problem`` that it has.

    Problems in order: field_count, bad_id, bad_time, null_value, duplicate_id (an earlier sound
    line has the same id). ``line`` keeps the raw text for the lines that are set aside.
    """
    names = ("id", "device_capability_id", "value", "timestamp", "quality", "source")
    raw = block_rows(lines, "capability_history").select(
        "line_no", "line", (F.size("fields") == F.size("columns")).alias("complete"), *[field(n).alias(n) for n in names])
    number = lambda c: F.when(F.col(c).rlike(WHOLE_NUMBER), F.col(c).try_cast("bigint"))
    typed = raw.withColumns({
        "id": number("id"), "device_capability_id": number("device_capability_id"),
        "timestamp": F.when(F.col("timestamp").rlike(DUMP_TIME), F.col("timestamp").try_cast("timestamp_ntz"))})
    judged = typed.withColumn("problem", F.when(~F.col("complete"), "field_count")
                              .when(F.col("id").isNull() | F.col("device_capability_id").isNull(), "bad_id")
                              .when(F.col("timestamp").isNull(), "bad_time")
                              .when(F.col("value").isNull(), "null_value"))
    repeated = (judged.filter("problem is null").groupBy("id").agg(F.min("line_no").alias("first_line"), F.count("*").alias("n"))
                .filter("n > 1").select("id", "first_line"))
    again = F.when(F.col("line_no") > F.col("first_line"), "duplicate_id")
    judged = judged.join(repeated, "id", "left").withColumn("problem", F.coalesce("problem", again))
    return judged.select("line_no", *[F.when(F.col("problem").isNull(), F.col(n)).alias(n) for n in names], "problem", "line")
