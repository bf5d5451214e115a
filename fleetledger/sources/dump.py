"""Rows of one table from plain-text database dumps.

A dump holds each table as a block: a line ``COPY public.<table> (<columns>) FROM stdin;``, one
tab-separated line per row, and a line ``\\.``. Many dumps may follow one another, each with its
own order of columns. ``\\N`` is NULL, an empty field is empty text, and backslash escapes stand
for tab, line feed, carriage return and backslash.

Blocks are found from their first and last lines alone, a few per dump. Rows meet their block by an
equality join on ranges of line numbers, so a block of any length is read by many tasks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

RANGE_LINES = 1 << 16


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_no`` (increasing, with gaps) and ``line`` of a dump stored as one text file."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))


def _blocks(lines: DataFrame, table: str) -> DataFrame:
    """One row per block: its columns in order, and the lines before and after its rows."""
    starts = F.col("line").startswith(f"COPY public.{table} (")
    marks = lines.filter(starts | (F.col("line") == "\\.")).select("line_no", "line", starts.alias("starts"))
    # Only first and last lines of blocks reach this window.
    in_order = Window.orderBy("line_no")
    names = F.split(F.regexp_extract("line", rf"^COPY public\.{re.escape(table)} \(([^)]*)\)", 1), ",")
    return (marks.withColumn("last", F.lead("line_no").over(in_order)).filter("starts")
            .select(F.col("line_no").alias("first"), "last",
                    F.transform(names, lambda name: F.regexp_replace(F.trim(name), '^"|"$', "")).alias("columns")))


def block_rows(lines: DataFrame, table: str) -> DataFrame:
    """``line_no``, ``line``, ``columns`` and the raw ``fields`` of every row of ``table``.

    A dump that was cut off inside the table counts up to its last line.
    """
    blocks = _blocks(lines, table)
    end = lines.agg(F.max("line_no").alias("end"))
    bounded = blocks.join(F.broadcast(end)).withColumn("last", F.coalesce("last", F.col("end") + 1)).drop("end")
    number_range = lambda c: F.floor(F.col(c) / RANGE_LINES)
    ranges = bounded.withColumn("range", F.explode(F.sequence(number_range("first"), number_range("last"))))
    return (lines.withColumn("range", number_range("line_no")).join(ranges, "range")
            .filter("line_no > first and line_no < last")
            .select("line_no", "line", "columns", F.split("line", "\t", -1).alias("fields")))


def field(name: str) -> Column:
    """Text of the named column in a row of :func:`block_rows`; NULL if the block has no such column."""
    raw = F.get("fields", (F.array_position("columns", F.lit(name)) - 1).cast("int"))

    def decoded(part: Column) -> Column:
        for escape, character in (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r")):
            part = F.replace(part, F.lit(escape), F.lit(character))
        return part

    # Between escaped backslashes every backslash starts an escape of its own.
    parts = F.split(raw, r"\\\\", -1)
    return F.when(raw != "\\N", F.array_join(F.transform(parts, decoded), "\\"))
