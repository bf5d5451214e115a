"""Lines that many documents share are removed from all of them.

A line's key is the line without ASCII white space at its ends, with A-Z in lower case. Keys of
at least ``min_chars`` characters that occur in at least ``min_documents`` documents lose all
their lines; the other lines are joined again in their order.

Defined cases: a null or empty text is one empty line, and stays as empty text; every row
counts as a document, also where rows repeat; a document may lose all its lines.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.scratch import store

WHITE_SPACE = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """The form in which lines are compared."""
    line = F.btrim(line, F.lit(WHITE_SPACE))
    # lower() is quick and changes letters beyond A-Z too, so it serves lines of single-byte characters only.
    return F.when(F.octet_length(line) == F.char_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def key_hash(key: Column) -> Column:
    """128 bits, so that different lines stay apart in a corpus of any size."""
    return F.struct(F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b"))


def drop_common_lines(documents: DataFrame, min_documents: int = 10, min_chars: int = 1) -> DataFrame:
    """Replace ``text`` by the lines that stay; add ``n_lines`` and ``n_dropped``.

    Each document hands on one short row per different line. Texts themselves are shuffled at
    most once, to meet the list of their own common lines.
    """
    documents = documents.drop("n_lines", "n_dropped").withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    keyed = documents.withColumn("_row", F.struct("doc_id", F.xxhash64("text")))
    lines = F.split("text", "\n", -1)
    keys = F.array_distinct(F.transform(F.filter(F.transform(lines, line_key), lambda k: F.char_length(k) >= min_chars),
                                        key_hash))
    seen = store(keyed.select("_row", F.explode(keys).alias("key")), "line-keys")
    common = seen.groupBy("key").count().filter(F.col("count") >= min_documents).select("key")
    dropped = (seen.join(common, "key", "left_semi").groupBy("_row")
               .agg(F.collect_set("key").alias("_common")))
    is_common = lambda line: F.array_contains(F.col("_common"), key_hash(line_key(line)))
    kept = F.when(F.col("_common").isNull(), lines).otherwise(F.filter(lines, lambda x: ~is_common(x)))
    return (keyed.join(dropped, "_row", "left").withColumn("_kept", kept)
            .withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.col("n_lines") - F.size("_kept"))
            .withColumn("text", F.array_join("_kept", "\n")).drop("_row", "_common", "_kept"))
