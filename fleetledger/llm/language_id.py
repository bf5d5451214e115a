"""Language identification with string kernels.

Two texts are as similar as the sets of byte n-grams (lengths 1 to 5 together) that occur in
them overlap; how often an n-gram occurs doesn't matter. Kernel ridge regression on this
similarity, one language against the rest, gives a score per language. The Nyström method
writes the kernel by a few hundred landmark texts. Since a text's similarity to all
landmarks is one matrix product, and the regression another, both are multiplied once after
fitting, and texts are scored in batches by a single product.

Fitting reads a bounded sample: ``training_texts`` labelled documents, shared evenly among the
languages and chosen by a hash. Everything else covers whole texts.

Defined cases: a text that is null or has no letter is ``und`` with score 0, and so is every
text if nothing is labelled; null labels aren't learned; repeated rows get equal answers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.words import blocks, text_bytes

UNKNOWN = "und"
ORDERS = (1, 2, 3, 4, 5)
FEATURES = 1 << 15
TRAINING_TEXTS = 3000
LANDMARKS = 300
RIDGE = 1e-3
SHARPNESS = 6.0
TEXTS_PER_PRODUCT = 64


def present_ngrams(texts: pa.Array) -> np.ndarray:
    """Texts by n-gram features: 1 where the text holds an n-gram hashed to that feature."""
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    present = np.zeros((len(texts), FEATURES), dtype=np.uint8)
    flat, row = present.reshape(-1), np.repeat(np.arange(len(texts)) * FEATURES, np.diff(bounds))
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(raw))
    code = np.zeros(len(raw), dtype=np.uint32)
    for order in range(1, max(ORDERS) + 1):
        code = code[: len(raw) - order + 1] * np.uint32(0x01000193) + raw[order - 1 :] + np.uint32(1)
        inside = left[: len(code)] >= order
        feature = (code * np.uint32(0x9E3779B1)) >> np.uint32(17)
        flat[(row[: len(code)] + feature)[inside]] = 1
    return present


@dataclass
class LanguageModel:
    """``weights``: features by languages."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, present: np.ndarray) -> np.ndarray:
        """Texts by languages; each text's scores add up to 1."""
        norm = np.sqrt(np.maximum(present.sum(axis=1, dtype=np.float32), 1))
        raw = present.astype(np.float32) @ self.weights / norm[:, None]
        odds = np.exp(SHARPNESS * (raw - raw.max(axis=1, keepdims=True)))
        return odds / odds.sum(axis=1, keepdims=True)


def fit(present: np.ndarray, labels: list[str], landmarks: int = LANDMARKS, ridge: float = RIDGE) -> LanguageModel:
    """Nyström kernel ridge regression; ``present`` has one row of features per labelled text."""
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    unit = lambda rows: rows / np.sqrt(np.maximum(rows.sum(axis=1, keepdims=True), 1))
    order = np.random.default_rng(0).permutation(len(present))[:landmarks]
    basis = unit(present[order].astype(np.float32))
    kernel = np.concatenate([unit(present[k : k + 256].astype(np.float32)) @ basis.T for k in range(0, len(present), 256)])
    wanted = np.array([[1.0 if label == language else -1.0 for language in languages] for label in labels])
    weight = 1 / np.array([labels.count(label) for label in labels])
    weighted = kernel * (weight / weight.mean())[:, None]
    core = weighted.T @ kernel + ridge * len(present) * (basis @ basis.T) + 1e-6 * np.eye(len(basis))
    return LanguageModel(languages, (basis.T @ np.linalg.solve(core, weighted.T @ wanted)).astype(np.float32))


def _small_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Few texts and few bytes at a time, so that memory stays bounded for any mix of lengths."""
    for block in blocks(batch, "text"):
        for k in range(0, block.num_rows, TEXTS_PER_PRODUCT):
            yield block.slice(k, TEXTS_PER_PRODUCT)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in _small_parts(batch):
            packed = np.packbits(present_ngrams(part.column("text")), axis=1)
            yield pa.RecordBatch.from_arrays(
                [part.column("chosen_by"), part.column("label"), pa.array([row.tobytes() for row in packed], pa.binary())],
                names=["chosen_by", "label", "features"])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.cast("string").rlike(r"\p{L}"), F.lit(False))


def train(labelled: DataFrame, training_texts: int = TRAINING_TEXTS, **parameters) -> LanguageModel:
    """Fit on a hash-chosen sample of ``labelled`` (``doc_id``, ``text``, ``lang``)."""
    labelled = labelled.filter("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    each = max(1, training_texts // max(1, len(counts)))
    even = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 40)) / float(1 << 40)
    part = F.lit(0.0)
    for language, count in counts.items():
        part = F.when(F.col("lang") == language, min(1.0, each / count)).otherwise(part)
    chosen = labelled.filter((even < part) & has_letter(F.col("text"))).select(
        F.xxhash64("doc_id", "text").alias("chosen_by"), F.col("lang").alias("label"), "text")
    rows = sorted(chosen.mapInArrow(_features, "chosen_by long, label string, features binary").collect())
    packed = np.frombuffer(b"".join(row["features"] for row in rows), np.uint8).reshape(len(rows), FEATURES // 8)
    return fit(np.unpackbits(packed, axis=1), [row["label"] for row in rows], **parameters)


def language_of(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang_pred`` and ``score`` (0 to 1) for each text."""
    shared = SparkContext.getOrCreate().broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        languages, best, score = np.array(shared.value.languages), [], []
        for part in _small_parts(pa.RecordBatch.from_arrays([texts], ["text"])):
            scores = shared.value.scores(present_ngrams(part.column("text")))
            best.append(languages[scores.argmax(axis=1)])
            score.append(scores.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(np.concatenate(best) if best else [], pa.string()),
             pa.array(np.concatenate(score) if score else [], pa.float64())], ["lang_pred", "score"])

    unknown = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return F.when(has_letter(text), predict(text.cast("string"))).otherwise(unknown) if model.languages else unknown


def keep_identified(documents: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """Documents whose language is known with at least ``min_score``; columns stay as they are."""
    return (documents.withColumn("_language", language_of(F.col("text"), model))
            .filter((F.col("_language.lang_pred") != UNKNOWN) & (F.col("_language.score") >= min_score)).drop("_language"))
