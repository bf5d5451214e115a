"""The corpus operators applied to a folder of stored tables, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetledger.llm import (collocations, decontaminate, filter_audit, language_id, license_scan, line_dedup, line_quality, mixing,
                             near_dedup, personal_data, sharding, token_store, warc)
from fleetledger.llm.scratch import shared_folder

SHARD_BYTES = 8 << 20


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the documents is held out from learning."""
    documents = _table(spark, root, "documents").withColumn(
        "held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = language_id.train(documents.filter("not held_out"))
    found = language_id.language_of(F.col("text"), model)
    return documents.select("doc_id", "held_out", found.alias("found")).select("doc_id", "held_out", "found.*")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_dedup.near_duplicate_classes(_table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that occur in documents, with the number of differing characters."""
    return decontaminate.find_items(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in documents."""
    return license_scan.find_licenses(_table(spark, root, "documents"))


def size_bounded_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of each document, no shard above ``SHARD_BYTES``."""
    return sharding.assign_shards(_table(spark, root, "documents").select("doc_id", "text"), SHARD_BYTES).select(
        "doc_id", "shard", "shard_bytes")


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Tokenise all documents into id files and read them back by key."""
    folder = shared_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = token_store.write_token_files(_table(spark, root, "documents"), tokenizer, folder)
    return token_store.read_token_files(files, folder)


def web_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives and read the records back."""
    folder = shared_folder(spark, "archives")
    return warc.read_archives(warc.write_archives(_table(spark, root, "pages"), folder), folder)


def mixture_sample(spark: SparkSession, root: str) -> DataFrame:
    """Which documents to train on so that sources, languages and topics reach their target shares."""
    documents = _table(spark, root, "documents")
    return mixing.sample_mixture(documents).select("doc_id", "draw_probability", "drawn")


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as counts and a digest."""
    return line_dedup.drop_common_lines(_table(spark, root, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def line_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict of each document, the counts behind it and a digest of its text without common lines."""
    return line_quality.judge_quality(_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost",
        "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five text filters removes from every source, for all orders of the filters."""
    failures = filter_audit.text_failures(_table(spark, root, "documents"), _table(spark, root, "labels"))
    return filter_audit.audit_filters(failures)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the strict spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, root, "documents"))
    strict = F.filter("spans", lambda s: s["strict"])
    counts = [personal_data.count_kind(strict, kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.spans_text(strict), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most, measured by their parts."""
    return collocations.find_collocations(_table(spark, root, "documents"))
