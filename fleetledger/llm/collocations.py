"""Phrases of several words that occur together more often than their parts suggest.

Texts are split into pieces at punctuation and line ends, pieces into words. Phrases of one to four
words are counted per language, and every phrase is judged by its best-explained cut into two parts.

Counts live in weighted acyclic automata: a path of words leads to a state that holds the phrase's
count, and equal states are stored once. Each shard of the corpus sorts its phrases and builds such
automata one phrase after another, one automaton for each range of first words. Those of all shards
are then united range by range, with counts added. The frequent phrases then go into automata backwards.
On the path to a phrase lie the counts of all its beginnings, on the backward path those of all its
ends, so both parts of every cut are read off on the way, and so is the commonest longer phrase.

Most phrases are too rare to matter. A phrase cannot be more frequent than the phrases inside it, so
before the automata are built the corpus is read once for each length, and hashes that are frequent
enough are marked in a bitmap of fixed size. Only phrases made of marked ones go on. A full
bitmap lets more phrases through, never fewer; results are exact.

Very common first words have many phrases. Words that make up a thousandth of the corpus, at most a
thousand, are spread over several ranges by the next word.

Defined cases: a null text is an empty text; a null language is ``und``; every row is a document; texts of
any length are read in blocks that end where a piece ends. Phrases are told apart by 64-bit hashes
within a shard's block and by their words everywhere else.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetledger.llm.scratch import store
from fleetledger.llm.words import blocks, mix

MAX_WORDS = 4
MIN_COUNT = 30
COVERED = 80  # a phrase is dropped if a longer one makes up this percentage of its occurrences
BLOCK_BYTES = 1 << 20
ROWS_PER_FLUSH = 1 << 20
PHRASES_PER_FLUSH = 1 << 19
BITMAP_BITS = 1 << 26  # 8 MB
_PART_BITS = 1 << 15  # what one value of bitmap_construct_agg holds
PHRASES_PER_RANGE = 50_000
SPREAD = 16  # ranges of a very common first word
RANKING_PARTS = 64
HASH_BITS = np.uint64((1 << 40) - 1)  # of a phrase's hash, when only counted

_BASE, _SEED = 0x9E3779B97F4A7C15, np.uint64(0x2545F4914F6CDD1D)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LOWER_BYTES = _LOWER.tobytes()
_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_GAP = _BREAK | np.isin(np.arange(256), list(b" \t"))
_powers: dict[int, np.ndarray] = {}


def _power(base: int, length: int) -> np.ndarray:
    if len(_powers.get(base, ())) < length:
        power = np.full(max(length, BLOCK_BYTES), base, np.uint64)
        power[0] = 1
        _powers[base] = np.multiply.accumulate(power)
    return _powers[base][:length]


def text_blocks(batch: pa.RecordBatch, limit: int = BLOCK_BYTES) -> Iterator[tuple[str, bytes]]:
    """Texts of each language joined by line ends, in blocks of about ``limit`` bytes that end with a piece."""
    for part in blocks(batch, "text", 4 * limit):
        texts: dict[str, list[str]] = {}
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            texts.setdefault(lang, []).append(text)
        yield from _cut(texts, limit)


def _cut(texts: dict[str, list[str]], limit: int) -> Iterator[tuple[str, bytes]]:
    for lang, some in texts.items():
        raw, start = "\n".join(some).encode(), 0
        while start < len(raw):
            end = start + limit
            while end < len(raw) and not _BREAK[raw[end]]:
                end += 1
            yield lang, raw[start:end]
            start = end


class Words:
    """Words of a block: where they are, a hash of each, and the piece it belongs to."""

    def __init__(self, lang: str, raw: bytes):
        self.raw = raw
        codes = np.frombuffer(raw, np.uint8)
        gap = np.concatenate([[True], _GAP[codes], [True]])
        self.starts, self.ends = np.flatnonzero(gap[:-2] & ~gap[1:-1]), np.flatnonzero(~gap[1:-1] & gap[2:]) + 1
        self.piece = np.cumsum(_BREAK[codes], dtype=np.int32)[self.starts]
        total = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(_VALUE[codes] * _power(_BASE, len(codes)), out=total[1:])
        back = _power(pow(_BASE, -1, 1 << 64), len(codes))[self.starts]
        seed = mix(np.array([zlib.crc32(lang.encode())], np.uint64))
        self.hashes = mix((total[self.ends] - total[self.starts]) * back + seed)

    def phrases(self, marked: np.ndarray | None, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the first words and hashes of all phrases whose shorter phrases are marked."""
        at, hashes = np.arange(len(self.starts)), self.hashes
        yield 1, at, hashes
        for words in range(2, longest + 1):
            known = np.zeros(len(self.starts) + 1, bool)
            known[at] = is_marked(marked, hashes)
            before = np.zeros(len(self.starts), np.uint64)
            before[at] = hashes
            at = at[known[at] & known[at + 1]]
            at = at[at + words <= len(self.starts)]
            at = at[self.piece[at] == self.piece[at + words - 1]]
            hashes = mix(before[at] * np.uint64(3) + self.hashes[at + words - 1] + _SEED)
            yield words, at, hashes

    def text(self, word: int) -> str:
        return self.raw[self.starts[word] : self.ends[word]].translate(_LOWER_BYTES).decode()


def is_marked(marked: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = hashes % np.uint64(BITMAP_BITS)
    return marked[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0


def _sums(hashes: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hashes, back = np.unique(np.concatenate(hashes), return_inverse=True)
    return hashes, np.bincount(back, np.concatenate(counts)).astype(np.int64)


def _count_hashes(marked, words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, rows = [], [], 0
        def flush():
            keys, sums = _sums(hashes, counts)
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)], names=["hash", "n"])
        for batch in batches:
            for lang, raw in text_blocks(batch):
                for length, _, found in Words(lang, raw).phrases(marked.value if marked else None, words):
                    if length == words:
                        keys, sums = np.unique(found & HASH_BITS, return_counts=True)
                        hashes.append(keys)
                        counts.append(sums)
                        rows += len(keys)
                if rows > ROWS_PER_FLUSH:
                    yield flush()
                    hashes, counts, rows = [], [], 0
        if rows:
            yield flush()
    return count


class Automaton:
    """Counts of phrases. Build it from sorted phrases; equal states are stored once.

    ``codes`` lists the states, ends first: count, number of arcs, then a word and a state for each
    arc. Words are places in ``words``. The last state is the start.
    """

    def __init__(self, phrases: Iterable[tuple[tuple[str, ...], int]]):
        states: dict[tuple, int] = {}
        self.words: dict[str, int] = {}
        path: list[list] = [[0]]  # count, then word and state of each finished arc
        last: tuple[str, ...] = ()

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                state = tuple(path.pop())
                path[-1] += self.words.setdefault(last[len(path) - 1], len(self.words)), states.setdefault(state, len(states))

        for phrase, count in phrases:
            same = 0
            while same < len(last) and same < len(phrase) and last[same] == phrase[same]:
                same += 1
            close(same)
            path += [[0] for _ in phrase[same:]]
            path[-1][0] += count
            last = phrase
        close(0)
        self.codes = [code for state in [*states, tuple(path[0])] for code in (state[0], len(state) // 2, *state[1:])]


def unite(total: list, words: list[str], codes: list[int]) -> None:
    """Add an automaton's counts to ``total``, a tree of [count, {word: subtree}]."""
    places, place = [], 0
    while place < len(codes):
        places.append(place)
        place += 2 + 2 * codes[place + 1]

    def add(node: list, place: int) -> None:
        node[0] += codes[place]
        for arc in range(place + 2, place + 2 + 2 * codes[place + 1], 2):
            word = words[codes[arc]]
            if word not in node[1]:
                node[1][word] = [0, {}]
            add(node[1][word], places[codes[arc + 1]])

    add(total, places[-1])


def automata_by_range(lang: str, phrases: list[tuple[tuple[str, ...], int]], common: set[str], ranges: int,
                      words: int) -> Iterator[pa.RecordBatch]:
    """One automaton for each range of first words. The empty phrase of the first one counts the ``words`` read."""
    parts: dict[int, list] = {0: [((), words)]}
    for phrase, n in phrases:
        turns = [0]
        if phrase[0] in common:  # alone it goes to all its ranges
            turns = range(SPREAD) if len(phrase) == 1 else [zlib.crc32(phrase[1].encode()) % SPREAD]
        for part in {(zlib.crc32(phrase[0].encode()) + turn) % ranges for turn in turns}:
            parts.setdefault(part, []).append((phrase, n))
    phrases.clear()
    while parts:
        part, some = parts.popitem()
        automaton = Automaton(sorted(some))
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang]), pa.array([part], pa.int64()), pa.array([list(automaton.words)], pa.list_(pa.string())),
             pa.array([automaton.codes], pa.list_(pa.int32()))], names=["lang", "part", "words", "codes"])


class Shard:
    """Frequent phrases of one language in one part of the corpus."""

    def __init__(self):
        self.words, self.common = 0, set()
        self.phrases: dict[int, tuple[str, ...]] = {}
        self.hashes, self.counts = [], []

    def add(self, block: Words, marked: np.ndarray, common: np.ndarray) -> None:
        self.words += len(block.starts)
        word_hashes = block.hashes.tolist()
        for length, at, hashes in block.phrases(marked, MAX_WORDS):
            frequent = is_marked(marked, hashes)
            keys, first, sums = np.unique(hashes[frequent], return_index=True, return_counts=True)
            self.hashes.append(keys)
            self.counts.append(sums)
            for key, place in zip(keys.tolist(), at[frequent][first].tolist()):
                if key not in self.phrases:  # the words of a longer phrase were met as phrases of one word
                    self.phrases[key] = ((block.text(place),) if length == 1 else
                                         tuple(self.phrases[word][0] for word in word_hashes[place : place + length]))
            if length == 1:
                self.common.update(self.phrases[key][0] for key in keys[np.isin(keys & HASH_BITS, common)].tolist())

    def counted(self) -> list[tuple[tuple[str, ...], int]]:
        if not self.hashes:
            return []
        return [(self.phrases.pop(key), n) for key, n in zip(*(x.tolist() for x in _sums(self.hashes, self.counts)))]


def _build_forwards(marked, common, ranges: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[str, Shard] = {}
        for batch in batches:
            for lang, raw in text_blocks(batch):
                shards.setdefault(lang, Shard()).add(Words(lang, raw), marked.value, common)
                if sum(len(shard.phrases) for shard in shards.values()) > PHRASES_PER_FLUSH:
                    yield from flush(shards)
        yield from flush(shards)

    def flush(shards: dict[str, Shard]) -> Iterator[pa.RecordBatch]:
        while shards:
            lang, shard = shards.popitem()
            yield from automata_by_range(lang, shard.counted(), shard.common, ranges, shard.words)
    return build


def _build_backwards(common: set[tuple[str, str]], ranges: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            phrases: dict[str, list] = {}
            for lang, phrase, n in zip(*(column.to_pylist() for column in batch.columns)):
                phrases.setdefault(lang, []).append((tuple(phrase.split(" ")[::-1]), n))
            for lang, some in phrases.items():
                yield from automata_by_range(lang, some, {word for of, word in common if of == lang}, ranges, 0)
    return build


def _read_paths(min_count: int, backwards: bool):
    """Unite the automata of each range and read every frequent phrase with the counts along its path."""
    def rows_of(lang: str, total: list) -> pa.RecordBatch:
        rows = [("", total[0], [], 0)]

        def walk(node: list, phrase: tuple[str, ...], passed: list[int]) -> None:
            for word, (count, longer) in node[1].items():
                if count >= min_count:
                    path = (*phrase, word)
                    most = max((n for n, _ in longer.values() if n >= min_count), default=0) if phrase else 0
                    rows.append((" ".join(path[::-1] if backwards else path), count, passed, most))
                    walk([count, longer], path, [*passed, count])

        walk(total, (), [])
        phrases, counts, passed, longer = zip(*rows)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(rows), pa.string()), pa.array(phrases, pa.string()), pa.array(counts, pa.int64()),
             pa.array(passed, pa.list_(pa.int64())), pa.array(longer, pa.int64())], names=["lang", "phrase", "a", "passed", "longer"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, [0, {}]
        for batch in batches:
            for row in range(batch.num_rows):
                lang, part, words, codes = (batch.column(k)[row].as_py() for k in ("lang", "part", "words", "codes"))
                if (lang, part) != current:
                    if current:
                        yield rows_of(current[0], total)
                    current, total = (lang, part), [0, {}]
                unite(total, words, codes)
        if current:
            yield rows_of(current[0], total)
    return read


def _unite_ranges(automata: DataFrame, min_count: int, backwards: bool) -> DataFrame:
    parts = automata.repartition("lang", "part").sortWithinPartitions("lang", "part")
    return parts.mapInArrow(_read_paths(min_count, backwards), "lang string, phrase string, a long, passed array<long>, longer long")


AUTOMATA = "lang string, part long, words array<string>, codes array<int>"


def _frequent(texts: DataFrame, marked, words: int, min_count: int) -> DataFrame:
    """Hashes of all phrases of ``words`` words that may occur ``min_count`` times, with their counts."""
    counts = texts.mapInArrow(_count_hashes(marked, words), "hash long, n long")
    return store(counts.groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count), "frequent-phrases")


def _mark(bitmap: np.ndarray, frequent: DataFrame) -> int:
    """Set the bits of ``frequent`` in ``bitmap``; returns the number of phrases."""
    place = F.col("hash").bitwiseAND(F.lit(BITMAP_BITS - 1))
    parts = frequent.select(F.floor(place / _PART_BITS).alias("part"), (place % _PART_BITS).alias("bit")).groupBy("part").agg(
        F.bitmap_construct_agg("bit").alias("bits"), F.count("*").alias("n")).collect()
    for row in parts:
        bitmap[row.part * _PART_BITS // 8 :][: _PART_BITS // 8] |= np.frombuffer(row.bits, np.uint8)
    return sum(row.n for row in parts)


def count_phrases(documents: DataFrame, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Frequent phrases of two to four words with the counts of their parts, and the words of each language.

    First frame: ``lang``, ``phrase``, count ``a``, ``firsts`` (counts of its first 1, 2, ... words), ``lasts`` (of its last
    1, 2, ... words) and ``longer`` (largest count of a phrase with one more word at either end). Second: ``lang``, ``n``.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                             F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    bitmap, marked, phrases = np.zeros(BITMAP_BITS // 8, np.uint8), None, 0
    for words in range(1, MAX_WORDS + 1):
        frequent = _frequent(texts, marked, words, min_count)
        if words == 1:
            total = frequent.agg(F.sum("n")).first()[0] or 0
            common = np.array([row.hash for row in frequent.filter(F.col("n") * 1000 >= total).select("hash").collect()], np.uint64)
        phrases += _mark(bitmap, frequent)
        marked = context.broadcast(bitmap.copy())
    ranges = 1 + phrases // PHRASES_PER_RANGE
    automata = texts.mapInArrow(_build_forwards(marked, common, ranges), AUTOMATA)
    forwards = store(_unite_ranges(automata, min_count, False), "phrases")
    # A common word was read in each of its ranges, always with its full count.
    single = forwards.filter((F.size("passed") == 0) & (F.col("phrase") != "")).select("lang", "phrase", "a").distinct()
    common = {(row.lang, row.phrase) for row in single.filter(F.col("a") * 1000 >= total).collect()}
    read, forwards = forwards.filter("phrase = ''"), forwards.filter(F.size("passed") > 0)
    ends = single.union(forwards.select("lang", "phrase", "a")).mapInArrow(_build_backwards(common, ranges), AUTOMATA)
    backwards = _unite_ranges(ends, min_count, True).select("lang", "phrase", F.col("passed").alias("lasts"), F.col("longer").alias("before"))
    both = (forwards.withColumnRenamed("passed", "firsts").join(backwards, ["lang", "phrase"])
            .withColumn("longer", F.greatest("longer", "before")).drop("before"))
    return both, read.groupBy("lang").agg(F.sum("a").alias("n"))


def find_collocations(documents: DataFrame, min_count: int = MIN_COUNT, covered: int = COVERED, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language.

    ``a``, ``l`` and ``r`` count the phrase and the two parts of its lowest-scoring cut, ``n`` the words of the
    language; ``score`` is 2,000,000 a / (l + r), rounded down: a million if the parts occur only together. Phrases are
    left out if a longer one makes up ``covered`` percent of their occurrences.
    """
    phrases, words = count_phrases(documents, min_count)
    size = F.size("firsts")
    cuts = F.transform(F.col("firsts"), lambda first, k: F.struct(first.alias("l"), F.get("lasts", size - 1 - k).alias("r"), k.alias("k")))
    exact = lambda c: c.cast("decimal(19,0)")
    score = lambda cut: F.call_function("div", exact(F.col("a")) * F.lit(2_000_000).cast("decimal(7,0)"), exact(cut["l"]) + exact(cut["r"]))
    scored = F.array_min(F.transform(cuts, lambda cut: F.struct(score(cut).alias("score"), cut["k"].alias("k"), cut["l"].alias("l"),
                                                                cut["r"].alias("r"))))
    # A longer phrase with that many occurrences contains one that is longer by a single word and has as many.
    kept = phrases.filter(100 * F.col("longer") < covered * F.col("a")).select("lang", "phrase", "a", scored.alias("cut"))
    best = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    # The best of every part first, so that one task never ranks all phrases of a language.
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    for keys in (["lang", part], ["lang"]):
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*best))).filter(F.col("rank") <= top)
    return kept.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
