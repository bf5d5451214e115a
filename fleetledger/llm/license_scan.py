"""Find license notices in documents, also when words were changed or added.

For each template, every text is read through overlapping windows as long as the template.
Windows and templates get MinHash values of their five-word shingles; a window that agrees
with a template in one band is a candidate. Windows start at least every eighth of their
length, so one of them covers a notice almost wholly; with ``BANDS`` bands of ``ROWS`` values a window
of similarity 0.6 or more is found with a probability above 0.99. Candidates are verified by
exact containment: the part of the template's shingles that occur in and around the window.
Licenses and their versions often differ in a few words only, so of all templates that match a
passage the one with the highest containment is reported, and the longest of equal ones.

Templates of fewer than five words have no shingle of their own and are found word for word. Tags of
the form "SPDX-License-Identifier: MIT" name their licenses, which are reported as they are written.

Punctuation separates words here, because notices are re-flowed and quoted. Defined cases: a
null or empty text holds no notice; a notice that occurs repeatedly in a
document is reported once; every row is a document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.license_templates import LICENSE_TEMPLATES
from fleetledger.llm.words import SHINGLE_WORDS, blocks, mix, shingle_hashes

BANDS = 12
ROWS = 2
CONTAINED = 0.8
WINDOWS_PER_LENGTH = 8
WORD = r"[^\x09-\x0d\x20!-/:-@\[-`{-~]+"
# License tags of source files: one identifier, or several joined by AND, OR and WITH.
SPDX_TAG = re.compile(r"SPDX-License-Identifier:[ \t]*([(A-Za-z0-9][A-Za-z0-9.+-]*(?:[ \t()]+(?:AND|OR|WITH)[ \t(]+[A-Za-z0-9.+-]+)*)")

_SEEDS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _shingles(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    return shingle_hashes(pc.replace_substring_regex(texts, r"[!-/:-@\[-`{-~]+", " "), size)


def _band_key(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The two 32-bit values of a band as one."""
    return first << np.uint64(32) | second


class TemplateFinder:
    def __init__(self, templates: Mapping[str, str]):
        self.by_length: dict[int, list[tuple[str, np.ndarray]]] = {}
        self.short: dict[int, dict[int, str]] = {}  # by number of words: hash of all words together
        bands: dict[int, list[np.ndarray]] = {}
        for name, text in templates.items():
            hashes, _ = _shingles(pa.array([text]))
            words = len(re.findall(WORD, text))
            if 0 < words < SHINGLE_WORDS:
                self.short.setdefault(words, {})[int(_shingles(pa.array([text]), words)[0][0])] = name
            if words < SHINGLE_WORDS:
                continue
            lows = np.array([(hashes * seed >> np.uint64(32)).min() for seed in _SEEDS])
            self.by_length.setdefault(len(hashes), []).append((name, np.unique(hashes)))
            bands.setdefault(len(hashes), []).append(_band_key(*lows.reshape(BANDS, ROWS).T))
        self.keys = {length: np.array(keys) for length, keys in bands.items()}  # templates by bands

    def candidates(self, hashes: np.ndarray) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """Windows that agree with a template in a band: start, length, name and shingles of the template."""
        hits = set()
        beyond = np.full(max(self.by_length, default=0), 1 << 32, np.uint64)  # lets windows pass the end
        for band in range(BANDS):
            lows = [np.concatenate([hashes * seed >> np.uint64(32), beyond]) for seed in _SEEDS[band * ROWS : (band + 1) * ROWS]]
            span = 1
            for length in sorted(self.by_length):
                while 2 * span <= length:  # least value of 1, 2, 4, ... shingles from each position on
                    lows, span = [np.minimum(low[:-span], low[span:]) for low in lows], 2 * span
                step = max(1, length // WINDOWS_PER_LENGTH)
                windows = _band_key(*[np.minimum(low[: len(hashes)], low[length - span :][: len(hashes)])[::step] for low in lows])
                for k, key in enumerate(self.keys[length][:, band]):
                    hits.update((window * step, length, k) for window in np.flatnonzero(windows == key).tolist())
        for start, length, k in sorted(hits):
            yield start, length, *self.by_length[length][k]

    def find_short(self, texts: pa.Array) -> Iterator[tuple[int, str, int]]:
        """Templates of few words, found as they are: row, name and first word."""
        for words, names in self.short.items():
            hashes, bounds = _shingles(texts, words)
            for place in np.flatnonzero(np.isin(hashes, np.array(list(names), np.uint64))).tolist():
                row = int(np.searchsorted(bounds, place, side="right")) - 1
                yield row, names[int(hashes[place])], place - int(bounds[row])

    def find(self, texts: pa.Array) -> list[tuple[int, str, float, int]]:
        """Notices in each text: row, template, contained part and first word."""
        hashes, bounds = _shingles(texts)
        matches = []
        for start, length, name, shingles in self.candidates(hashes):
            row = int(np.searchsorted(bounds, start, side="right")) - 1
            slack = length // 4
            low, high = max(start - slack, bounds[row]), min(start + length + slack, bounds[row + 1])
            places = low + np.flatnonzero(np.isin(hashes[low:high], shingles))
            part = len(np.unique(hashes[places])) / len(shingles)
            if part >= CONTAINED:
                matches.append((part, length, row, name, places))
        best: dict[tuple[int, str], tuple[float, int]] = {}
        for row, name, first in self.find_short(texts):
            best.setdefault((row, name), (1.0, first))
        tagged = pc.fill_null(pc.match_substring(texts, "SPDX-License-Identifier:"), False)
        for row in np.flatnonzero(tagged.to_numpy(zero_copy_only=False)).tolist():
            text = texts[row].as_py()
            for tag in SPDX_TAG.finditer(text):
                for name in re.findall(r"[A-Za-z0-9.+-]+", tag.group(1)):
                    if name not in ("AND", "OR", "WITH"):
                        best.setdefault((row, name.rstrip(".")), (1.0, len(re.findall(WORD, text[: tag.start()]))))
        taken = np.zeros(len(hashes), bool)
        for part, _, row, name, places in sorted(matches, key=lambda m: (-m[0], -m[1], m[2], m[3], m[4][0])):
            if 2 * taken[places].sum() <= len(places):  # else a better template has this passage
                taken[places[0] : places[-1] + 1] = True
                best.setdefault((row, name), (part, int(places[0] - bounds[row])))
        return [(row, name, *match) for (row, name), match in best.items()]


def _scan(templates: dict[str, str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = TemplateFinder(templates)
        for batch in batches:
            for part in blocks(batch, "text"):
                rows, names, contained, words = zip(*found) if (found := finder.find(part.column("text"))) else ([],) * 4
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(names, pa.string()),
                     pa.array(contained, pa.float64()), pa.array(words, pa.int64())],
                    names=["doc_id", "license", "contained", "first_word"])
    return scan


def find_licenses(documents: DataFrame, templates: Mapping[str, str] = LICENSE_TEMPLATES) -> DataFrame:
    """One row per document and notice found: ``doc_id``, ``license``, ``contained`` (0.8 to 1), ``first_word``."""
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_scan(dict(templates)), "doc_id long, license string, contained double, first_word long")
