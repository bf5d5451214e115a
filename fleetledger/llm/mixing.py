"""Sample documents so that tokens follow target shares of source, language and topic.

Tokens are summed for every combination of the marginal columns. Iterative proportional
fitting rakes these sums: one column after the other, they are scaled to its targets, until
all targets hold together. No combination is asked for more tokens than it has; what it
lacks is taken from the others of its row. The ratio of raked to present tokens is the
probability with which a document of that combination is drawn.

Defined cases: null is a value like any other; values without a target share form one group
that keeps its natural share; a document without tokens has the probability of its
combination; repeated rows are drawn together.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.scratch import store

OTHER = "\0other"
SWEEPS = 200
TOLERANCE = 1e-6
MOST_LOCAL = 1 << 16  # combinations that the driver fits by itself


def tempered_shares(tokens: DataFrame, column: str, exponent: float = 0.7) -> DataFrame:
    """``value`` and ``share`` in proportion to (tokens of the value) ** ``exponent``, for every value but null.

    An exponent below 1 lifts small values and lowers dominant ones.
    """
    return (tokens.groupBy(F.col(column).cast("string").alias("value")).agg(F.sum("tokens").alias("tokens"))
            .filter("value is not null and tokens > 0").select("value", F.pow("tokens", F.lit(exponent)).alias("share")))


def rake(present: np.ndarray, targets: list[np.ndarray], keep: float) -> np.ndarray:
    """Fit an array of token sums to the target shares of each axis; never above ``present``.

    ``keep`` is the part of all tokens to draw. Where targets can't be met because a value
    has too few tokens, the nearest reachable sums result.
    """
    budget = keep * present.sum()
    drawn = present * keep
    for _ in range(SWEEPS):
        before = drawn
        for axis, shares in enumerate(targets):
            others = tuple(k for k in range(drawn.ndim) if k != axis)
            sums = drawn.sum(axis=others)
            factor = np.divide(shares * budget, sums, out=np.zeros_like(sums), where=sums > 0)
            drawn = np.minimum(drawn * factor.reshape([-1 if k == axis else 1 for k in range(drawn.ndim)]), present)
        if np.abs(drawn - before).max(initial=0) <= TOLERANCE * max(budget, 1):
            break
    return drawn


def rake_table(cells: DataFrame, axes: int, keep: float) -> DataFrame:
    """The steps of ``rake`` for a table of any size: one row per combination, sums joined back to it.

    ``cells`` has ``_present`` and, for each axis k, ``_group<k>`` and its target ``_share<k>``; ``_drawn`` is added.
    """
    budget = keep * (cells.agg(F.sum("_present")).first()[0] or 0)
    drawn = cells.withColumn("_drawn", F.col("_present") * keep)
    for _ in range(SWEEPS):
        drawn = drawn.withColumn("_before", F.col("_drawn"))
        for k in range(axes):
            sums = drawn.groupBy(f"_group{k}").agg(F.sum("_drawn").alias("_sum"))
            factor = F.when(F.col("_sum") > 0, F.col(f"_share{k}") * budget / F.col("_sum")).otherwise(0.0)
            drawn = (drawn.join(sums, f"_group{k}")
                     .withColumn("_drawn", F.least(F.col("_drawn") * factor, F.col("_present"))).drop("_sum"))
        drawn = store(drawn, "raked")
        if (drawn.agg(F.max(F.abs(F.col("_drawn") - F.col("_before")))).first()[0] or 0) <= TOLERANCE * max(budget, 1):
            break
    return drawn.drop("_before")


def _rake_cells(cells: DataFrame, axes: int, keep: float, most_local: int) -> DataFrame:
    """Add ``_drawn`` to ``cells``: by arrays if these have at most ``most_local`` places, else by ``rake_table``."""
    rows = cells.limit(most_local + 1).collect()
    index = [{v: n for n, v in enumerate(dict.fromkeys(row[f"_group{k}"] for row in rows))} for k in range(axes)]
    if math.prod(map(len, index)) > most_local:
        return rake_table(cells, axes, keep)
    present, shares = np.zeros([len(axis) for axis in index]), [np.zeros(len(axis)) for axis in index]
    places = [tuple(index[k][row[f"_group{k}"]] for k in range(axes)) for row in rows]
    for place, row in zip(places, rows):
        present[place] = row["_present"]
        for k in range(axes):
            shares[k][place[k]] = row[f"_share{k}"]
    drawn = rake(present, shares, keep)
    return cells.sparkSession.createDataFrame(
        [(*row, float(drawn[place])) for place, row in zip(places, rows)], cells.schema.add("_drawn", "double"))


def draw_probabilities(documents: DataFrame, targets: Mapping[str, DataFrame | Mapping[str, float]], sums: DataFrame,
                       keep: float = 0.5, most_local: int = MOST_LOCAL) -> DataFrame:
    """Add ``draw_probability``. ``targets``: for each column the wanted share of its values.

    Shares are a mapping or a table of ``value`` and ``share``; they need not add up to 1. ``sums`` holds
    the ``tokens`` of every combination of these columns that occurs in ``documents``. Up to
    ``most_local`` combinations are fitted in the driver's memory, more of them as tables, by the same steps.
    """
    spark, axes = documents.sparkSession, range(len(targets))
    groups = [f"_group{k}" for k in axes]
    keys = [F.col(c).alias(f"_key{k}") for k, c in enumerate(targets)]
    cells, wanted = sums.groupBy(*keys).agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("_tokens")), []
    for k, shares in enumerate(targets.values()):
        if not isinstance(shares, DataFrame):
            shares = spark.createDataFrame([(v, float(x)) for v, x in shares.items()], "value string, share double")
        wanted.append(shares.agg(F.sum("share")).first()[0] or 0)
        shares = shares.select(F.col("value").alias(f"_group{k}"), F.col("share").alias(f"_share{k}"))
        cells = (cells.join(shares, F.col(f"_key{k}").cast("string") == F.col(f"_group{k}"), "left")
                 .withColumn(f"_group{k}", F.coalesce(f"_group{k}", F.lit(OTHER))))
    cells = store(cells, "mixture-cells")
    natural = cells.agg(F.sum("_tokens").alias("all"), *(
        F.sum(F.when(F.col(g) == OTHER, F.col("_tokens"))).alias(g) for g in groups)).first()
    others = [(natural[g] or 0) / max(natural["all"] or 0, 1) for g in groups]
    targeted = [F.coalesce(F.col(f"_share{k}") * ((1 - others[k]) / max(wanted[k], 1e-300)), F.lit(others[k])).alias(f"_share{k}")
                for k in axes]
    grouped = cells.groupBy(*groups, *(f"_share{k}" for k in axes)).agg(F.sum("_tokens").alias("_present"))
    raked = _rake_cells(store(grouped.select(*groups, *targeted, "_present"), "mixture-groups"), len(groups), keep, most_local)
    probability = F.when(F.col("_present") > 0, F.col("_drawn") / F.col("_present")).otherwise(float(keep))
    table = store(cells.join(raked.select(*groups, probability.alias("draw_probability")), groups)
                  .select(*(f"_key{k}" for k in axes), "draw_probability"), "draw-probabilities")
    same = [documents[c].eqNullSafe(table[f"_key{k}"]) for k, c in enumerate(targets)]
    return documents.drop("draw_probability").join(table, same, "left").drop(*(f"_key{k}" for k in axes))


def draw(documents: DataFrame, seed: int = 0) -> Column:
    """True for documents to take: a hash of ``doc_id``, even over 0 to 1, is below the probability."""
    even = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) / float(1 << 52)
    return even < F.col("draw_probability")


def text_topic(text: Column) -> Column:
    """A coarse topic by surface: legal notices, contact details, figures, markup or prose."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return (F.when(text.rlike(r"(?i)\b(licen[sc]e|licensed|copyright|warranty)\b"), "legal")
            .when(text.rlike(r"[\w.+-]@[\w-]+\.\w"), "contact")
            .when(text.rlike(r"\d{3}"), "figures")
            .when(text.rlike(r"[#*$%&|<>]{3}"), "markup")
            .otherwise("prose"))


def sample_mixture(documents: DataFrame, keep: float = 0.7, exponent: float = 0.7, seed: int = 0) -> DataFrame:
    """Add ``draw_probability`` and ``drawn`` for shares tempered by ``exponent`` in every marginal.

    Tokens are estimated as a quarter of the UTF-8 length. ``keep`` is the part of all tokens to draw.
    """
    tokens = F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) / 4
    documents = documents.withColumn("_topic", text_topic(F.col("text")))
    sums = store(documents.groupBy("source", "lang", "_topic").agg(F.sum(tokens).alias("tokens")), "mixture-sums")
    targets = {column: tempered_shares(sums, column, exponent) for column in ("source", "lang", "_topic")}
    mixed = draw_probabilities(documents, targets, sums, keep)
    return mixed.withColumn("drawn", draw(mixed, seed)).drop("_topic")
