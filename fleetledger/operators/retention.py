"""Retention rules of the periodic cleanup.

``DELETE ... WHERE cond`` keeps a row whose condition is NULL, so every rule removes a row
only when its condition is definitely true: ``filter(~coalesce(cond, false))``. The cut-off
is a literal, so the predicate is pushed into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.times import ntz

DEFAULT_AS_OF = dt.datetime(2025, 6, 1)
EVENT_DAYS = 90
EVENT_SEVERITIES = ("low", "medium")       # severities that expire
COMMAND_DAYS = 30
COMMAND_STATUSES = ("acknowledged", "failed")  # finished command states that expire


def _cut(as_of: dt.datetime, days: int) -> Column:
    return ntz(as_of - dt.timedelta(days=days))


def event_removed(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    return F.coalesce((F.col("timestamp") < _cut(as_of, EVENT_DAYS)) & F.col("severity").isin(*EVENT_SEVERITIES),
                      F.lit(False))


def command_removed(as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    return F.coalesce((F.col("created_at") < _cut(as_of, COMMAND_DAYS)) & F.col("status").isin(*COMMAND_STATUSES),
                      F.lit(False))


def history_removed(retention_days: int | None, as_of: dt.datetime = DEFAULT_AS_OF, ts_col: str = "ts") -> Column:
    if retention_days is None:
        return F.lit(False)
    return F.coalesce(F.col(ts_col) < _cut(as_of, int(retention_days)), F.lit(False))


def _kept(time_col: str, cut: Column, flag_col: str, flags) -> Column:
    # The negation of "time < cut AND flag IN flags" with NULLs kept, written as an OR of
    # simple predicates so the Parquet scan can evaluate it.
    return (F.col(time_col).isNull() | (F.col(time_col) >= cut) | F.col(flag_col).isNull()
            | ~F.col(flag_col).isin(*flags))


def history_kept(retention_days: int | None, as_of: dt.datetime = DEFAULT_AS_OF, ts_col: str = "ts") -> Column:
    if retention_days is None:
        return F.lit(True)
    return F.col(ts_col).isNull() | (F.col(ts_col) >= _cut(as_of, int(retention_days)))


def expire_events(events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return events.filter(_kept("timestamp", _cut(as_of, EVENT_DAYS), "severity", EVENT_SEVERITIES))


def expire_commands(commands: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return commands.filter(_kept("created_at", _cut(as_of, COMMAND_DAYS), "status", COMMAND_STATUSES))


def retention_report(table_name: str, df: DataFrame, removed: Column) -> DataFrame:
    """One row: rows_before, rows_removed, rows_kept for one table, in a single pass."""
    flag = F.when(removed, 1).otherwise(0)
    return df.agg(F.count(F.lit(1)).alias("rows_before"), F.sum(flag).alias("rows_removed")).select(
        F.lit(table_name).alias("table_name"), F.col("rows_before").cast("long"),
        F.coalesce(F.col("rows_removed"), F.lit(0)).cast("long").alias("rows_removed"),
        (F.col("rows_before") - F.coalesce(F.col("rows_removed"), F.lit(0))).cast("long").alias("rows_kept"))
