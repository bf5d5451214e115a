"""Quality rules for documents, the main one by lines that repeat across a host's documents.

Base rules look at one text: too few words, or too many words inside repeated three-word
windows. The cross-document rule counts, for every host, in how many different texts a
line occurs. Lines above ``max_texts_per_host`` are navigation, notices and other boilerplate and
are removed; a document that loses more than ``max_lost`` of its characters with them is depleted
and rejected. Copies of a whole text count once, because finding copies is another step's task.

Everything is DataFrame functions. Defined cases: a null text has no words and fails; null
is a host like any other; lines without a word don't count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.line_dedup import key_hash, line_key
from fleetledger.llm.scratch import store
from fleetledger.llm.sieve import split_by_keys

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur at least twice in the list."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))

    def repeated(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["hash"] == x["hash"], F.lit(False))
        return F.filter(s, lambda x, i: same(x, i - 1) | same(x, i + 1))

    def covered(starts: Column) -> Column:
        first = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(starts, first, lambda a, at: F.struct(
            at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")), lambda a: a["n"])

    starts = lambda s: F.sort_array(F.transform(repeated(s), lambda x: x["at"]))
    return F.when(F.size(words) < 3, 0).otherwise(covered(_bind(F.sort_array(windows(words)), starts)))


def text_measures(text: Column) -> Column:
    """Struct of the base rules' counts for one text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, f"{WHITE_SPACE}+"), lambda w: w != "")
    worded = F.filter(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    of_words = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(w).cast("long").alias("n_repeat_words"))
    of_lines = lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")
    return F.struct(_bind(words, of_words).alias("words"), _bind(worded, of_lines).alias("n_dup_lines"),
                    F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"))


def drop_host_lines(documents: DataFrame, host: str, max_texts_per_host: int) -> DataFrame:
    """Add ``kept_text`` without the common lines of the document's host, ``n_dropped`` lines and the share ``lost``.

    ``lost`` is the share of characters, white space at the ends of lines aside. Only texts that
    may hold a common line are shuffled, to meet the list of these lines.
    """
    keyed = documents.withColumn("_text", key_hash(F.struct(F.col(host), F.col("text"))))
    lines = F.split("text", "\n", -1)
    host_key = lambda key: key_hash(F.struct(F.col(host), key))
    keys = F.array_distinct(F.transform(F.filter(F.transform(lines, line_key), lambda k: k != ""), host_key))
    seen = store(keyed.select("_text", F.explode(keys).alias("key")).distinct(), "host-lines")
    common = seen.groupBy("key").count().filter(F.col("count") > max_texts_per_host).select("key")
    dropped = store(seen.join(common, "key", "left_semi").groupBy("_text").agg(F.collect_set("key").alias("_common")),
                    "common-host-lines")
    some, none = split_by_keys(keyed.withColumn("_mark", F.col("_text.a")), "_mark", dropped.select("_text.a"))
    marked = some.join(dropped, "_text", "left").unionByName(none, allowMissingColumns=True)
    is_common = lambda line: F.array_contains(F.col("_common"), host_key(line_key(line)))
    chars = lambda x: F.aggregate(x, F.lit(0), lambda n, line: n + F.char_length(line_key(line)))
    touched = F.col("_common").isNotNull()
    return (marked.withColumn("_kept", F.when(touched, F.filter(lines, lambda x: ~is_common(x))))
            .withColumn("kept_text", F.when(touched, F.array_join("_kept", "\n")).otherwise(F.col("text")))
            .withColumn("n_dropped", F.when(touched, F.size(lines) - F.size("_kept")).otherwise(0).cast("long"))
            .withColumn("lost", F.when(touched, (chars(lines) - chars(F.col("_kept"))) / chars(lines)).otherwise(0.0))
            .drop("_text", "_mark", "_common", "_kept"))


def judge_quality(documents: DataFrame, host: str = "source", min_words: int = 50, max_repeated: int = 50,
                  max_texts_per_host: int = 10, max_lost: float = 0.7) -> DataFrame:
    """Replace ``text`` by its lines that are not common in its host; add counts, ``lost``, ``base_failed`` and ``kept``.

    Every document stays, with its verdict in ``kept``. The base rules and their counts are
    about the text as it came.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_dropped", "lost", "base_failed", "kept"]
    documents = documents.drop(*added).withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (drop_host_lines(documents, host, max_texts_per_host).withColumn("_m", text_measures(F.col("text")))
            .withColumn("text", F.col("kept_text"))
            .select(*documents.columns, "_m.words.*", "_m.n_dup_lines", "_m.n_symbols", "n_dropped", "lost")
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (F.col("lost") <= max_lost)))
