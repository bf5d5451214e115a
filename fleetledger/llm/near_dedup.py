"""Near-duplicate documents by weighted MinHash over word shingles.

Two texts are linked when the multisets of their five-word shingles overlap by at least
``threshold`` (sum of the smaller counts over sum of the larger ones). A class is a set of
texts joined by links, directly or through others; its id is its smallest ``doc_id``.

1. Every text gets a BagMinHash signature: each shingle owns independent Poisson processes
   over dyadic ranges of its count, and each component keeps the earliest point that falls
   below the text's count. Two signatures agree in a component with a probability equal to
   the weighted Jaccard similarity.
2. Equal texts are collapsed, so that a text copied a million times is one text from here on.
3. Signatures are cut into bands. All texts of a bucket are compared with one of them and
   joined into classes, which settles most buckets at a cost in proportion to their size.
4. Buckets that still hold several classes are cut into blocks, one bucket for each set of
   texts. A task takes two blocks and finds the overlaps of all their texts by matrix
   products; only links that join classes leave the task, so no table of pairs exists.

Every comparison covers whole texts and is exact.

Defined cases: a null text or one without words is linked to nothing and is its own class;
texts of one to four words are linked only to texts of the same words; rows with a null
``doc_id`` keep a null class unless their text also belongs to a document with an id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.graph import components
from fleetledger.llm.scratch import store
from fleetledger.llm.sieve import split_by_keys
from fleetledger.llm.words import blocks, mix, multisets, shingle_hashes

BANDS = 24
ROWS = 6
THRESHOLD = 0.8
BLOCK_TEXTS = 256
FEATURES_PER_PRODUCT = 4096

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW48 = np.uint64((1 << 48) - 1)


def _points(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """One Poisson process per shingle and dyadic range of its count: seed, text, width, share.

    The ranges are [0, 1), [1, 2), [2, 4), [4, 8) and so on. ``share`` is the part of the
    range that lies below the count; points beyond it belong to larger counts only.
    """
    text, shingle = (keys >> np.uint64(48)).astype(np.int64), keys & _LOW48
    parts = [(mix(shingle * _STEP), text, np.ones(len(keys)), np.ones(len(keys)))]
    low = 1
    while True:
        more = np.flatnonzero(counts > low)
        if not len(more):
            break
        share = np.minimum((counts[more] - low) / low, 1.0)
        seed = mix(shingle[more] * _STEP + np.uint64(low))
        parts.append((seed, text[more], np.full(len(more), float(low)), share))
        low *= 2
    return tuple(np.concatenate(column) for column in zip(*parts))


def signatures(keys: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash signature of each text: the earliest valid point of every component.

    A process is followed only as long as its next point could still lower a component.
    """
    earliest = np.full((texts, size), np.inf)
    flat = earliest.reshape(-1)
    seed, text, width, share = _points(keys, counts)
    time = np.zeros(len(seed))
    while len(seed):
        seed = seed + _STEP
        draw = mix(seed)
        time = time - np.log1p((draw >> np.uint64(11)) * -(2.0**-53)) / (size * width)
        latest = earliest.max(axis=1)[text] if len(text) > texts else earliest[text].max(axis=1)
        alive = time < latest
        seed, text, width, share, time, draw = (x[alive] for x in (seed, text, width, share, time, draw))
        place = mix(draw ^ _STEP)
        valid = (place >> np.uint64(32)) * 2.0**-32 < share
        component = (place & np.uint64(0xFFFFFFFF)) % np.uint64(size)
        np.minimum.at(flat, text[valid] * size + component[valid].astype(np.int64), time[valid])
    return earliest


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal components throughout the band."""
    points = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), bands, rows)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), points.shape[:2]) * _STEP
    for row in range(rows):
        key = mix(key ^ points[:, :, row])
    return key.view(np.int64)


def _sketch(bands: int, rows: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text"):
                hashes, bounds = shingle_hashes(part.column("text"))
                keys, counts = multisets(hashes, bounds)
                found = band_keys(signatures(keys, counts, part.num_rows, bands * rows), bands, rows)
                shingles = np.diff(bounds)
                some = shingles > 0
                ends = np.concatenate([[0], np.cumsum(some * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("key_a"), part.column("key_b"), pa.array(shingles),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(found[some].reshape(-1)))],
                    names=["doc_id", "key_a", "key_b", "shingles", "bands"])
    return sketch


def _verify(threshold: float):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch, "text_a"):
                a, count_a = multisets(*(left := shingle_hashes(part.column("text_a"))))
                b, count_b = multisets(*(right := shingle_hashes(part.column("text_b"))))
                both, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                shared = np.bincount((both >> np.uint64(48)).astype(np.int64),
                                     np.minimum(count_a[at_a], count_b[at_b]), part.num_rows)
                either = np.diff(left[1]) + np.diff(right[1]) - shared
                linked = pa.array(shared >= threshold * either - 1e-9)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], names=["a", "b"]).filter(linked)
    return verify


def _texts_of(ids: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents that the only column of ``ids`` names."""
    wanted = store(ids.toDF("doc_id").distinct(), "compared-ids")
    candidates, _ = split_by_keys(documents, "doc_id", wanted)
    return store(candidates.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "compared-texts")


def verified_links(pairs: DataFrame, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Those of the ``pairs`` (a, b: ids of documents) whose whole texts overlap enough."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b"))), documents)
    side = lambda name: texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))
    return (pairs.join(side("b"), "b").join(side("a"), "a").select("a", "b", "text_a", "text_b")
            .mapInArrow(_verify(threshold), "a long, b long"))


def overlaps(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shared shingles of every two texts, and the shingles of each; repeats count as often as they occur in both."""
    hashes, bounds = shingle_hashes(texts)
    keys, counts = multisets(hashes, bounds)
    repeat = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = np.repeat(keys, counts)
    row, feature = (keys >> np.uint64(48)).astype(np.int64), mix((keys & _LOW48) + repeat.astype(np.uint64) * _STEP)
    _, feature, texts_with = np.unique(feature, return_inverse=True, return_counts=True)
    column = np.cumsum(texts_with > 1) - 1
    row, column = row[texts_with[feature] > 1], column[feature[texts_with[feature] > 1]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(texts), len(texts)), np.float32)
    for start in range(0, int(column.max(initial=-1)) + 1, FEATURES_PER_PRODUCT):
        low, high = np.searchsorted(column, [start, start + FEATURES_PER_PRODUCT])
        holds = np.zeros((len(texts), FEATURES_PER_PRODUCT), np.float32)
        holds[row[low:high], column[low:high] - start] = 1
        shared += holds @ holds.T
    return shared, np.diff(bounds)


def _join_classes(threshold: float):
    def join_classes(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids, classes = (group.column(name).to_numpy().copy() for name in ("text_id", "class"))
        shared, size = overlaps(group.column("text").chunk(0))
        linked = shared >= threshold * (size[:, None] + size - shared) - 1e-6
        links = []
        for a in range(len(ids)):
            for b in np.flatnonzero(linked[a, :a] & (classes[:a] != classes[a])).tolist():
                if classes[a] != classes[b]:
                    links.append((ids[a], ids[b]))
                    classes[classes == classes[a]] = classes[b]
        return pa.table([pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], ["a", "b"])
    return join_classes


def _links_between_classes(buckets: DataFrame, documents: DataFrame, threshold: float) -> DataFrame:
    """Links that join different classes of a bucket. ``blocks``: into how many blocks the bucket is cut."""
    block = F.pmod(F.xxhash64("text_id"), F.col("blocks")).cast("int")
    cells = (buckets.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "text_id", "class"))
    texts = _texts_of(buckets.select("text_id"), documents).withColumnRenamed("doc_id", "text_id")
    return cells.join(texts, "text_id").groupBy("bucket", "low", "high").applyInArrow(_join_classes(threshold), "a long, b long")


def near_duplicate_classes(documents: DataFrame, threshold: float = THRESHOLD,
                           bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """One row per row of ``documents``: its ``doc_id`` and its ``class_id``."""
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("key_a"),
                             F.xxhash64(F.lit(1), "text").alias("key_b"))
    sketches = store(keyed.mapInArrow(
        _sketch(bands, rows), "doc_id long, key_a long, key_b long, shingles long, bands array<long>"), "sketches")
    texts = store(sketches.filter("shingles > 0 and doc_id is not null").groupBy("key_a", "key_b")
                  .agg(F.min("doc_id").alias("text_id"), F.first("shingles").alias("shingles"),
                       F.first("bands").alias("bands")), "texts")
    members = texts.select(F.explode("bands").alias("bucket"), "text_id", "shingles")
    shared = store(members.groupBy("bucket").count().filter("count > 1").select("bucket"), "shared-buckets")
    members, _ = split_by_keys(members, "bucket", shared)
    hubs = members.groupBy("bucket").agg(F.count("*").alias("n"), F.min(F.struct("text_id", "shingles")).alias("hub"))
    members = store(members.join(hubs.filter("n > 1").select("bucket", "hub"), "bucket"), "buckets")

    similar_size = lambda x, y: F.least(x, y) >= threshold * F.greatest(x, y)
    pairs = store(members.filter((F.col("text_id") != F.col("hub.text_id")) & similar_size("shingles", "hub.shingles"))
                  .select(F.col("hub.text_id").alias("a"), F.col("text_id").alias("b")).distinct(), "pairs")
    links = store(verified_links(pairs, documents, threshold), "links")
    grouped = store(members.select("bucket", "text_id")
                    .join(components(links).withColumnRenamed("node", "text_id"), "text_id", "left")
                    .withColumn("class", F.coalesce("component", "text_id")), "grouped-buckets")
    same_texts = [F.bit_xor(F.xxhash64(F.lit(seed), "text_id")).alias(f"texts_{seed}") for seed in (0, 1)]
    mixed = (grouped.groupBy("bucket").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.count("*").alias("n"), *same_texts)
             .filter("low < high").groupBy("n", "texts_0", "texts_1").agg(F.min("bucket").alias("bucket"))
             .select("bucket", F.ceil(F.col("n") / BLOCK_TEXTS).cast("int").alias("blocks")))
    classes = components(links.union(_links_between_classes(grouped.join(mixed, "bucket"), documents, threshold)))

    text_classes = (texts.select("key_a", "key_b", "text_id")
                    .join(classes, F.col("text_id") == F.col("node"), "left")
                    .select("key_a", "key_b", F.coalesce("component", "text_id").alias("class")))
    worded = F.when(F.col("shingles") > 0, F.col("class"))
    return (sketches.join(text_classes, ["key_a", "key_b"], "left")
            .select("doc_id", F.coalesce(worded, F.col("doc_id")).alias("class_id")))


def keep_one_of_each_class(documents: DataFrame, **parameters) -> DataFrame:
    """Documents without their near duplicates: of each class the smallest ``doc_id`` stays.

    Columns stay as they are. Rows that repeat a ``doc_id`` count as one document, of which one
    row stays; rows with a null ``doc_id`` all stay, because they cannot be told apart.
    """
    classes = store(near_duplicate_classes(documents, **parameters), "classes")
    ids = classes.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max(F.col("doc_id") == F.col("class_id")).alias("first"))
    unsettled = store(ids.filter("doc_id is not null and (rows > 1 or not first)"), "unsettled")
    candidates, settled = split_by_keys(documents, "doc_id", unsettled.select("doc_id"))
    others = unsettled.filter("not first").select(F.col("doc_id").alias("_other_id"))
    kept = candidates.join(others, candidates.doc_id == F.col("_other_id"), "left_anti").dropDuplicates(["doc_id"])
    return settled.unionByName(kept)
