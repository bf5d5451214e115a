"""Find benchmark items inside documents, also when some characters differ.

An item may differ from the passage by an edit distance of up to ``error_rate`` of its length.
Split into one piece more than that budget allows errors, at least one piece must occur
unchanged (the pigeonhole principle). One automaton finds the pieces of all items in a single
pass over a text; each hit is verified with Myers' bit-parallel edit distance.

Texts are compared in lower case with white space collapsed. Items below ``min_chars`` must occur without
any difference and as whole words; those of one or two words are common phrases too, so they count only
where they are the whole document. Defined cases: null or empty texts and items match nothing; equal
items are all reported; of several occurrences the closest counts; items are passed in blocks of
bounded size, each block against all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR_RATE = 0.06
MIN_CHARS = 40
ITEMS_PER_BLOCK = 20_000
PHRASE_WORDS = 3  # shorter items are found only as a whole document


def normalise(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def closest_match(pattern: str, text: str) -> tuple[int, int]:
    """Smallest edit distance between ``pattern`` and any part of ``text``, and where that part ends."""
    masks: dict[str, int] = {}
    for k, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << k
    full, top = (1 << len(pattern)) - 1, 1 << len(pattern) - 1
    up, down, score = full, 0, len(pattern)
    best = (score, 0)
    for end, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        across = (((equal & up) + up) ^ up) | equal
        rise = down | ~(across | up) & full
        fall = up & across
        score += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        diagonal = equal | down
        up, down = fall | ~(diagonal | rise) & full, rise & diagonal
        if score < best[0]:
            best = (score, end)
    return best


class ItemFinder:
    """Finds a block of items in texts. ``items``: pairs of item id and normalised text."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float = ERROR_RATE, min_chars: int = MIN_CHARS):
        self.min_chars = min_chars
        self.items = [(item, text, int(len(text) * error_rate) if len(text) >= min_chars else 0) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * n // (budget + 1) for n in range(budget + 2)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(text[start:end], []).append((k, end))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def is_whole(self, item: str, text: str, start: int) -> bool:
        """Whether a short item at ``start`` is made of whole words, or is the whole text if it has few."""
        end = start + len(item)
        if item.count(" ") < PHRASE_WORDS - 1:
            return item == text
        return not (text[:start][-1:].isalnum() and item[0].isalnum() or text[end : end + 1].isalnum() and item[-1].isalnum())

    def find(self, text: str) -> dict[int, tuple[int, int]]:
        """For each item in ``text`` (by position in ``items``): edit distance, and end of the passage."""
        found: dict[int, tuple[int, int]] = {}
        tried = set()
        for last, places in self.automaton.iter(text) if self.items else ():
            for k, piece_end in places:
                start = last + 1 - piece_end
                if found.get(k, (1, 0))[0] == 0 or (k, start) in tried:
                    continue
                tried.add((k, start))
                _, item, budget = self.items[k]
                if start >= 0 and text.startswith(item, start):
                    if len(item) >= self.min_chars or self.is_whole(item, text, start):
                        found[k] = (0, start + len(item))
                    continue
                if not budget:
                    continue
                begin = max(0, start - budget)
                distance, end = closest_match(item, text[begin : start + len(item) + budget])
                if distance <= budget and distance < found.get(k, (budget + 1, 0))[0]:
                    found[k] = (distance, begin + end)
        return found


def _item_blocks(benchmark: DataFrame, size: int) -> Iterator[list[tuple[int, str]]]:
    """Items with a text, ``size`` at a time."""
    block = []
    for item_id, text in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        if normal := normalise(text):
            block.append((item_id, normal))
        if len(block) == size:
            yield block
            block = []
    if block:
        yield block


def _search(items, error_rate: float, min_chars: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = ItemFinder(items.value, error_rate, min_chars)
        for batch in batches:
            rows = [(doc_id.as_py(), finder.items[k][0], *match)
                    for doc_id, text in zip(batch.column("doc_id"), batch.column("text"))
                    for k, match in finder.find(normalise(text.as_py())).items()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4,
                names=["doc_id", "item_id", "distance", "passage_end"])
    return search


def find_items(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
               min_chars: int = MIN_CHARS, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """One row per document and item found in it.

    ``distance`` counts the characters that differ; ``passage_end`` is a position in the
    normalised text.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, distance long, passage_end long"
    result = documents.sparkSession.createDataFrame([], schema)
    for block in _item_blocks(benchmark, items_per_block):
        result = result.union(texts.mapInArrow(_search(context.broadcast(block), error_rate, min_chars), schema))
    return result


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE,
                      min_chars: int = MIN_CHARS, items_per_block: int = ITEMS_PER_BLOCK) -> DataFrame:
    """Documents that hold no benchmark item; columns stay as they are.

    Each row is judged where its text is, so no text is shuffled and ids don't matter.
    """
    def holds_item(items):
        finders = []

        @F.arrow_udf("boolean")
        def judge(texts: pa.Array) -> pa.Array:
            if not finders:
                finders.append(ItemFinder(items.value, error_rate, min_chars))
            return pa.array([bool(finders[0].find(normalise(text.as_py()))) for text in texts], pa.bool_())
        return judge

    for block in _item_blocks(benchmark, items_per_block):
        judge = holds_item(documents.sparkSession.sparkContext.broadcast(block))
        documents = documents.filter(~judge(F.col("text").cast("string")))
    return documents
