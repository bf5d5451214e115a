"""Shards of bounded size by extendible hashing.

Documents are placed by the leading bits of a hash of their key. The directory starts with
one bucket; a bucket whose documents hold more than ``max_bytes`` is split on its next bit,
and only such buckets are, until every shard fits. A shard's name is its bit prefix, so growth
splits single shards instead of dealing out the corpus anew.

Defined cases: a null or empty text counts 0 bytes; a null key is hashed like any other value;
rows that repeat a key are told apart by their text, which enters the hash too. A shard stays above the limit only if
it holds a single document, or equal rows, which no hash can part.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.scratch import store

MAX_SHARD_BYTES = 256 << 20
BITS_PER_ROUND = 8
HASH_BITS = 63


def _prefix(column: str, bits: int | Column) -> Column:
    """The leading ``bits`` of a 63-bit hash."""
    return F.call_function("shiftright", F.col(column), (F.lit(HASH_BITS) - bits).cast("int"))


def shard_directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """Split buckets until they fit: rows (``cell_bits``, ``cell``, ``depth``) for ranges of hashes.

    ``sizes`` has ``hash`` and ``bytes`` of each document. Bytes are summed once for fine cells
    of the hash range, then for every coarser bucket above them; a cell belongs to the
    shallowest bucket that fits. Cells that are too large themselves are cut finer in a
    further round, which reads only their documents.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    done, bits = None, min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / max_bytes)))) + BITS_PER_ROUND)
    above = 0
    while True:
        cells = store(sizes.groupBy(_prefix("hash", F.lit(bits)).alias("cell"))
                      .agg(F.sum("bytes").alias("bytes"), F.min("hash").alias("low"), F.max("hash").alias("high")),
                      "shard-cells")
        buckets = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(above), F.lit(bits))).alias("depth"))
        bucket = F.call_function("shiftright", F.col("cell"), (F.lit(bits) - F.col("depth")).cast("int"))
        fitting = (buckets.groupBy("depth", bucket.alias("bucket")).agg(F.sum("bytes").alias("bytes"))
                   .filter(F.col("bytes") <= max_bytes).select("depth", "bucket"))
        depth = (buckets.withColumn("bucket", bucket).join(fitting, ["depth", "bucket"])
                 .groupBy("cell").agg(F.min("depth").alias("depth")))
        # A cell of one hash value cannot be split and ends as a shard of its own.
        found = store(cells.join(depth, "cell", "left")
                      .withColumn("depth", F.coalesce("depth", F.when((F.col("low") == F.col("high")) | (F.lit(bits) == HASH_BITS), bits)))
                      .select(F.lit(bits).alias("cell_bits"), "cell", "depth"), "shard-directory")
        settled = found.filter("depth is not null")
        done = settled if done is None else done.union(settled)
        large = found.filter("depth is null").select("cell")
        if large.isEmpty():
            return done
        sizes = store(sizes.withColumn("cell", _prefix("hash", F.lit(bits))).join(large, "cell", "left_semi")
                      .select("hash", "bytes"), "oversized-cells")
        above, bits = bits + 1, min(HASH_BITS, bits + BITS_PER_ROUND)


def assign_shards(documents: DataFrame, max_bytes: int = MAX_SHARD_BYTES, key: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Add ``shard`` (the bit prefix as text, ``root`` for a single shard) and ``shard_bytes``.

    ``shard_bytes`` is the document's own share: the UTF-8 length of its text. Columns of
    those names are replaced.
    """
    documents = documents.drop("shard", "shard_bytes")
    hashed = documents.withColumns({
        "_hash": F.call_function("shiftrightunsigned", F.xxhash64(F.col(key), F.col(text)), F.lit(1)),
        "shard_bytes": F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)).cast("long")})
    sizes = store(hashed.select(F.col("_hash").alias("hash"), F.col("shard_bytes").alias("bytes")), "document-sizes")
    directory = store(shard_directory(sizes, max_bytes), "directory")
    levels = [row[0] for row in directory.select("cell_bits").distinct().sort("cell_bits").collect()]
    placed = hashed.withColumn("_depth", F.lit(None).cast("int"))
    for bits in levels:
        cells = directory.filter(F.col("cell_bits") == bits).select(
            F.col("cell").alias("_cell"), F.col("depth").alias("_found"))
        placed = (placed.withColumn("_at", _prefix("_hash", F.lit(bits)))
                  .join(cells, F.col("_at") == F.col("_cell"), "left")
                  .withColumn("_depth", F.coalesce("_depth", "_found")).drop("_at", "_cell", "_found"))
    name = F.lpad(F.bin(_prefix("_hash", F.col("_depth"))), F.col("_depth"), F.lit("0"))
    return placed.withColumn("shard", F.when(F.col("_depth") == 0, "root").otherwise(name)).drop("_hash", "_depth")


def write_shards(documents: DataFrame, folder: str, **parameters) -> None:
    """Write documents as Parquet, one sub-folder per shard and each shard by one task."""
    placed = assign_shards(documents, **parameters)
    placed.repartition("shard").write.partitionBy("shard").parquet(folder)
