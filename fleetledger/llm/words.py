"""Words and word shingles of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than ASCII white space, in lower case. Texts arrive as
Arrow string arrays; the functions work on their bytes, without a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
BLOCK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def blocks(batch: pa.RecordBatch, column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` whose texts hold about ``limit`` bytes, or one longer text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    group = np.cumsum(sizes, dtype=np.int64) // limit
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in one array, and where each text starts (one more at the end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[starts[0] : starts[-1]], starts - starts[0]


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and the index of each text's first word (one more at the end)."""
    raw, bounds = text_bytes(pc.utf8_lower(texts))
    n = len(raw)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64)
    solid = ~_SPACE[raw]
    before = np.empty(n, dtype=bool)
    before[0], before[1:] = False, solid[:-1]
    before[bounds[:-1][bounds[:-1] < n]] = False
    starts = np.flatnonzero(solid & ~before)
    after = np.empty(n, dtype=bool)
    after[-1], after[:-1] = False, solid[1:]
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    ends = np.flatnonzero(solid & ~after) + 1
    power = np.full(n, _BASE, dtype=np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(_BYTE[raw] * power, out=total[1:])
    back = np.full(n, _INVERSE, dtype=np.uint64)
    back[0] = 1
    np.multiply.accumulate(back, out=back)
    return mix((total[ends] - total[starts]) * back[starts]), np.searchsorted(starts, bounds)


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words, and the index of each text's first one.

    A text of fewer words has one shingle, which holds them all; a text without words has none.
    """
    words, first = word_hashes(texts)
    count = np.diff(first)
    per_text = np.where(count > 0, np.maximum(count - size + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(per_text)])
    text = np.repeat(np.arange(len(count)), per_text)
    start = np.arange(bounds[-1]) - bounds[text] + first[text]
    end = first[text + 1]
    out = np.zeros(len(start), dtype=np.uint64)
    for k in range(size):
        at = start + k
        word = words[np.minimum(at, len(words) - 1)] if len(words) else out
        out = mix(out * np.uint64(3) + np.where(at < end, word, np.uint64(0)))
    return out, bounds


def multisets(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text with their counts.

    The keys hold the text's index in the upper 16 bits and 48 bits of the hash below.
    """
    text = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    keys = np.sort((text << np.uint64(48)) | (hashes >> np.uint64(16)))
    if not len(keys):
        return keys, np.zeros(0, np.int64)
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.diff(np.concatenate([new, [len(keys)]]))
