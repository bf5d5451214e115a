"""Global 1-based positions without funnelling rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single partition.
Instead the rows are range-sorted across all partitions and checkpointed, so each row's
partition and position within it are fixed. A table with one row per partition (its size
is bounded by the partition count) then turns partition sizes into offsets, and each
row's rank is its partition's offset plus its position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_dir

_PART = "__part"
_MID = "__mid"


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                total_col: str | None = None) -> DataFrame:
    """Add ``rank_col`` (1-based position under ``order``) and optionally the row count.

    ``order`` must be a total order (end it with a unique key) so ranks are unique.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    placed = (df.orderBy(*order)
              .withColumn(_PART, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())
              .checkpoint(eager=True))
    sizes = placed.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    running = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("__n").over(running), F.lit(0)).alias("__offset"),
        F.sum("__n").over(Window.partitionBy(F.lit(1))).alias("__total"),
    )
    ranked = placed.join(F.broadcast(offsets), _PART)
    position = F.col(_MID) - F.shiftleft(F.col(_PART).cast("long"), 33)
    ranked = ranked.withColumn(rank_col, (F.col("__offset") + position + 1).cast("long"))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("__total").cast("long"))
    return ranked.drop(_PART, _MID, "__offset", "__total")
