"""Signs of faults: readings that break with a sensor's recent values, commands without effect.

Both look at the neighbours of a row in time. Work is split by time too, so that one busy sensor
spreads over many tasks; what a part needs from other parts is carried over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_rank
from ..session import checkpoint_dir

SMALLEST_JUMP = 0.001
CHUNK_ROWS = 10_000


def _with_neighbours(numbers: DataFrame, baseline: int) -> DataFrame:
    """``numbers`` in chunks, each with the ``baseline`` rows before it; those have ``own`` false.

    Chunks are equal parts of all rows in the order of capability and time, so neither a busy sensor nor
    many silent ones make a chunk larger or add more than ``baseline`` rows to it.
    """
    size = max(CHUNK_ROWS, baseline)
    order = [F.col("device_capability_id"), F.col("ts"), F.col("msg_id")]
    place = F.col("place") - 1
    home = F.floor(place / size)
    needed = F.when(place % size >= size - baseline, F.array(home, home + 1)).otherwise(F.array(home))
    checkpoint_dir(numbers.sparkSession)
    # Stored first: sorting all rows reads them twice, and decoding them costs more than that.
    stored = numbers.select("device_capability_id", "ts", "msg_id", "value").checkpoint()
    return (global_rank(stored, order, "place")
            .select("*", home.alias("home"), F.explode(needed).alias("chunk"))
            .withColumn("own", F.col("chunk") == F.col("home")).drop("place", "home"))


def anomalies(numbers: DataFrame, baseline: int = 30, least: int = 10, deviations: float = 3.0) -> DataFrame:
    """Numbers (msg_id, device_capability_id, ts, value) far from the mean of the ``baseline`` numbers before them.

    Far means more than ``deviations`` standard deviations and more than ``SMALLEST_JUMP``.
    Numbers with fewer than ``least`` before them are not judged.
    """
    before = Window.partitionBy("chunk", "device_capability_id").orderBy("ts", "msg_id").rowsBetween(-baseline, -1)
    judged = _with_neighbours(numbers, baseline).select(
        "*", F.count("value").over(before).alias("known"), F.avg("value").over(before).alias("mean"),
        F.stddev_pop("value").over(before).alias("deviation"))
    far = F.abs(F.col("value") - F.col("mean")) > F.greatest(deviations * F.col("deviation"), F.lit(SMALLEST_JUMP))
    return judged.filter(F.col("own") & (F.col("known") >= least) & far).select(
        "msg_id", "device_capability_id", "ts", "value", "mean", "deviation")


def next_readings(commands: DataFrame, readings: DataFrame) -> DataFrame:
    """``commands`` (device_capability_id, ts, ...) with ``next``: the capability's first reading at or after ``ts``.

    ``next`` is a struct of ts, msg_id and the column ``content`` of ``readings``; null without such a reading.
    """
    day = F.to_date("ts").alias("day")
    reading = F.struct("ts", "msg_id", "content")
    answers = readings.filter("ts is not null").select("device_capability_id", day, "ts", reading.alias("reading"))
    asked = commands.select("device_capability_id", day, "ts", F.struct(*commands.columns).alias("command"))
    # Backwards in time; at equal times readings come first, the one with the smallest id last of them.
    back = (Window.partitionBy("device_capability_id", "day")
            .orderBy(F.desc("ts"), F.col("command").isNotNull(), F.desc("reading.msg_id")).rowsBetween(Window.unboundedPreceding, 0))
    same_day = (asked.unionByName(answers, allowMissingColumns=True)
                .withColumn("next", F.last("reading", ignorenulls=True).over(back)))
    days_back = Window.partitionBy("device_capability_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    later = (same_day.groupBy("device_capability_id", "day")
             .agg(F.min_by("reading", F.when(F.col("reading").isNotNull(), F.struct("ts", "reading.msg_id"))).alias("first"))
             .withColumn("later", F.last("first", ignorenulls=True).over(days_back)).drop("first"))
    return (same_day.filter("command is not null").join(later, ["device_capability_id", "day"])
            .select("command.*", F.coalesce("next", "later").alias("next")))
