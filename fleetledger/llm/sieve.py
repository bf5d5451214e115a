"""Tell rows that a key set cannot contain from the rest, without moving them.

A join against a small part of a large table would send the whole table over the network. The
keys are therefore first marked in a bitmap of fixed size, which every executor can hold. Rows
whose bit is not set are certainly not among the keys; only the others need the join. More keys
than the bitmap can tell apart make it let more rows through, never fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIEVE_BITS = 1 << 26  # 8 MB
_PART_BITS = 1 << 15  # what one value of bitmap_construct_agg holds


def _place(key: Column) -> Column:
    return F.when(key.isNotNull(), F.pmod(F.xxhash64(key.cast("long")), F.lit(SIEVE_BITS)))


def split_by_keys(rows: DataFrame, column: str, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows that may have one of the ``keys`` (a frame of one column) in ``column``, and rows that have none.

    Every row is in exactly one of the two; rows with a null are among the latter.
    """
    place = _place(F.col(keys.columns[0]))
    bitmap = (keys.select(F.floor(place / _PART_BITS).alias("_part"), (place % _PART_BITS).alias("_bit")).filter("_part is not null")
              .repartition("_part").groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    place = _place(rows[column])
    bit = place % _PART_BITS
    byte = F.conv(F.hex(F.substring(F.col("_bits"), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = (F.floor(place / _PART_BITS) == F.col("_part")) & (F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1)
    bitmap = F.broadcast(bitmap)
    return rows.join(bitmap, marked, "left_semi"), rows.join(bitmap, marked, "left_anti")
