"""What each of several filters removes, for every order in which they could be applied.

A document fails some of the filters. Filters already applied form a state, a subset of them, and
the next filter is an edge to a larger subset. What an edge removes depends only on the documents
that no filter of its state has caught, not on the order within the state, so all orders share
the same few edges. The number of orders that run over an edge is the number of ways to reach its
state times the number of ways to go on to the full set; weighted with it, an edge's removals add
up to the filter's Shapley value. The steps of a single order are edges read one after another.

Documents are reduced to one row per part and combination of failed filters before anything
else, so the corpus is read once, whatever the number of orders.

Defined cases: a null text is an empty text; a null part is the part ''; documents without a
label are neither good nor toxic; a document without an id has no smaller one before it, so it
never counts as a copy; rows that repeat one id are no copies of each other. An empty table gives
no rows.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.line_dedup import key_hash

WHITE_SPACE = r"[\x20\x09-\x0D]"


def text_failures(documents: DataFrame, labels: DataFrame, part: str = "source", min_words: int = 50,
                  min_distinct: int = 65, max_capitals: int = 5) -> DataFrame:
    """Which of five filters each document fails: ``part``, booleans ``A`` to ``E``, ``good`` and ``toxic``.

    A: fewer than ``min_words`` words. B: fewer than ``min_distinct`` percent of them differ. C: more than
    ``max_capitals`` percent of the characters are A-Z. D: a symbol of markup or code. E: the text of a
    document with a smaller id.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = (documents.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), text.alias("text"))
            .select("*", F.filter(F.split("text", f"{WHITE_SPACE}+"), lambda word: word != "").alias("words")))
    words = F.size("words")
    judged = rows.select(
        "doc_id", "part", key_hash(F.col("text")).alias("key"),
        (words < min_words).alias("A"),
        (100 * F.size(F.array_distinct("words")) < min_distinct * words).alias("B"),
        (100 * F.regexp_count("text", F.lit("[A-Z]")) > max_capitals * F.char_length("text")).alias("C"),
        F.col("text").rlike("[#$%&*|]").alias("D"))
    # Joined on key and id together: however many copies a text has, they spread over all tasks.
    first = judged.groupBy("key").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    none = F.lit(False)
    return (judged.join(first, ["key", "doc_id"], "left").join(marks, "doc_id", "left")
            .select("part", "A", "B", "C", "D", (F.col("first").isNull() & F.col("doc_id").isNotNull()).alias("E"),
                    F.coalesce("good", none).alias("good"), F.coalesce("toxic", none).alias("toxic")))


def lattice(filters: str) -> list[tuple[int, int, int]]:
    """Edges of the subset lattice: state as a bit set, filter, and how many orders run over the edge."""
    full = (1 << len(filters)) - 1
    edges = [(state, k) for state in range(full + 1) for k in range(len(filters)) if not state >> k & 1]
    reach, leave = {0: 1}, {full: 1}
    for state, k in edges:  # in ascending order every state is complete before its edges are followed
        reach[state | 1 << k] = reach.get(state | 1 << k, 0) + reach[state]
    for state, k in reversed(edges):
        leave[state] = leave.get(state, 0) + leave[state | 1 << k]
    return [(state, k, reach[state] * leave[state | 1 << k]) for state, k in edges]


def audit_filters(failures: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of the filters and step.

    ``failures`` has a boolean column named after each filter, and ``part``, ``good`` and ``toxic``.
    Counts are of documents in the part: ``kept`` after the step, ``removed`` in it, ``redundant`` (fail the
    filter but were removed earlier), ``unique_fails`` (fail this filter only), ``good_lost``, ``toxic_lost``, and
    ``shapley``, the filter's removals summed over all orders.
    """
    spark = failures.sparkSession
    failed = sum((F.when(F.col(name), 1 << k).otherwise(0) for k, name in enumerate(filters)), F.lit(0))
    groups = failures.groupBy("part", failed.alias("failed")).agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))
    edge = F.explode(F.array(*[F.struct(F.lit(state).alias("state"), F.lit(k).alias("filter"), F.lit(orders).alias("orders"))
                               for state, k, orders in lattice(filters)])).alias("edge")
    alive = F.col("failed").bitwiseAND(F.col("edge.state")) == 0
    fails = F.col("failed").bitwiseAND(F.expr("shiftleft(1, edge.filter)")) != 0
    total = lambda name, rule: F.sum(F.when(rule, F.col(name)).otherwise(0))
    edges = (groups.select("*", edge).groupBy("part", "edge.state", "edge.filter", "edge.orders").agg(
        total("n", alive & ~fails).alias("kept"), total("n", alive & fails).alias("removed"),
        total("good", alive & fails).alias("good_lost"), total("toxic", alive & fails).alias("toxic_lost"),
        (total("n", fails) - total("n", alive & fails)).alias("redundant"),
        total("n", F.col("failed") == F.expr("shiftleft(1, edge.filter)")).alias("unique_fails")))
    shapley = edges.groupBy("part", "filter").agg(F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    steps = [("".join(order), step + 1, sum(1 << filters.index(name) for name in order[:step]), filters.index(order[step]))
             for order in permutations(filters) for step in range(len(filters))]
    steps = spark.createDataFrame(steps, "filter_order string, step int, state int, filter int")
    # Both broadcast sides have a size fixed by the number of filters.
    return (edges.join(shapley, ["part", "filter"]).join(F.broadcast(steps), ["state", "filter"])
            .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
                    "shapley"))
