"""Rate limits on a stream of requests, right also for requests that arrive late.

A window opens at a client's first hit, so a late hit may move every window after it. The state
therefore keeps the hits of each client and limiter, in spans of one hour, each with the window that is
open at its end. New hits go to their places, and spans are counted again from the first one that
changed until the open window is as it was; usually that is one span. A batch reads and writes only
those spans, whatever the client did before.

Each batch appends the spans that changed. A window may reach into the next span, so the result adds
up the newest version of every span. Requests logged twice are equal and take one place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from ..functions.times import from_micros, micros
from ..operators.ratelimit import LIMITS, WINDOW_MICROS, limiter_of_route
from .common import feed, keep_state_on_disk, new_run_dir, read_written

SPAN_MICROS = 4 * WINDOW_MICROS
STATE = "hits binary, open_at long, open_hits long, version long"
OUTPUT = "ip string, limiter string, span long, version long, window_start long, hits long, last_hit long"
NO_WINDOW = -(1 << 62)


def count_windows(times: list[int], open_at: int, open_hits: int) -> tuple[list[list[int]], int, int]:
    """Windows of sorted hits as [start, hits, last hit], given the window open before them, and the one open after."""
    windows: list[list[int]] = []
    for at in times:
        if at >= open_at + WINDOW_MICROS:
            open_at, open_hits = at, 0
        open_hits += 1
        if not windows or windows[-1][0] != open_at:
            windows.append([open_at, 0, at])
        windows[-1][1:] = windows[-1][1] + 1, at
    return windows, open_at, open_hits


class ClientWindows(StatefulProcessor):
    """Hits and windows of one client address and limiter."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.spans = handle.getMapState("spans", "span long", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        hits = pd.concat(list(rows))[["at", "req_id"]].to_numpy(np.int64)
        new = {int(span): hits[hits[:, 0] // SPAN_MICROS == span] for span in np.unique(hits[:, 0] // SPAN_MICROS)}
        known = sorted({*new, *(span for span, in self.spans.keys())})
        place, out = known.index(min(new)), []
        open_at, open_hits = NO_WINDOW, 0
        if place:
            _, open_at, open_hits, _ = self.spans.getValue((known[place - 1],))
        waiting, settled = set(new), False
        for span in known[place:]:
            if settled and not waiting:
                break
            before = self.spans.getValue((span,)) if self.spans.containsKey((span,)) else (b"", None, None, 0)
            if settled and span not in waiting:
                _, open_at, open_hits, _ = before
                continue
            held = np.frombuffer(before[0], np.int64).reshape(-1, 2)
            held = np.unique(np.concatenate([held, new.get(span, held[:0])]), axis=0)  # in order of time, then request
            windows, open_at, open_hits = count_windows(held[:, 0].tolist(), open_at, open_hits)
            self.spans.updateValue((span,), (held.tobytes(), open_at, open_hits, before[3] + 1))
            out += [(*key, span, before[3] + 1, *window) for window in windows]
            waiting.discard(span)
            settled = (open_at, open_hits) == before[1:3]
        yield pd.DataFrame(out, columns=[column.split()[0] for column in OUTPUT.split(", ")])

    def close(self) -> None:
        pass


def run(spark: SparkSession, root: str, base: str, files_per_batch: int | None = None) -> None:
    """Take in all requests that have arrived since the last run with the same ``base``."""
    keep_state_on_disk(spark)
    hits = (feed(spark, root, "api_requests", files_per_batch).withColumn("limiter", limiter_of_route())
            .filter("limiter is not null").select("ip", "limiter", micros(F.col("ts")).alias("at"), "req_id"))
    spans = hits.groupBy("ip", "limiter").transformWithStateInPandas(ClientWindows(), OUTPUT, "append", "None")
    (spans.writeStream.format("parquet").option("checkpointLocation", f"{base}/_checkpoints")
     .trigger(availableNow=True).start(f"{base}/spans").awaitTermination())


def windows(spark: SparkSession, base: str) -> DataFrame:
    """All windows counted so far."""
    spans = read_written(spark, f"{base}/spans")
    if spans is None:
        spans = spark.createDataFrame([], OUTPUT)
    newest = spans.groupBy("ip", "limiter", "span").agg(F.max("version").alias("version"))
    limits = F.create_map(*[F.lit(x) for pair in LIMITS.items() for x in pair])
    found = (spans.join(newest, ["ip", "limiter", "span", "version"]).groupBy("ip", "limiter", "window_start")
             .agg(F.sum("hits").alias("hits"), F.max("last_hit").alias("last_hit")))
    return found.select("ip", "limiter", from_micros(F.col("window_start")).alias("window_start"), "hits",
                        F.greatest(F.lit(0), F.col("hits") - limits[F.col("limiter")]).alias("refused"), from_micros(F.col("last_hit")).alias("last_hit"))


def stream_rate_limit(spark: SparkSession, root: str) -> DataFrame:
    """Request windows of every client address, with the hits counted and refused, built as a stream."""
    base = new_run_dir(spark, "stream-rate-limit")
    run(spark, root, base)
    return windows(spark, base)
