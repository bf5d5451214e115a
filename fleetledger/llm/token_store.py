"""Tokenised documents as raw id files with constant-time access by key.

Documents are sorted by ``doc_id`` across files. Each file pair holds one range of them:

* ``<name>.ids``: all token ids in little-endian order, 2 bytes each if the vocabulary allows and
  4 otherwise, documents one after another, each closed by the end id. Nothing else is in
  the file, so trainers can map it into memory as it is.
* ``<name>.index``: a numpy archive with a minimal perfect hash from ``doc_id`` to the document's
  place in the file, fingerprints that reject unknown keys, and the offsets of all documents.

The list of files is a table of its own, written last by Spark; only listed files count.

Defined cases: a null or empty text is a document of the end id alone; rows that repeat a
``doc_id`` follow each other, and access by key gives the first; rows with a null ``doc_id``
come first and can only be read in sequence.
"""

from __future__ import annotations

import io
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetledger.llm.files import open_folder, write_file
from fleetledger.llm.perfect_hash import PerfectHash
from fleetledger.llm.scratch import store

END_ID = 1
CACHED_WORDS = 1 << 20
FILE_COLUMNS = "part int, name string, documents long, tokens long, id_bytes int"


class WordEncoder(dict):
    """Token ids of single words, kept for reuse; words repeat far more often than texts.

    Valid for tokenizers that split at white space before anything else and ignore case, as
    lower-casing byte-pair encoders with word ends do.
    """

    def __init__(self, tokenizer_json: str, dtype: str):
        super().__init__()
        self.tokenizer, self.dtype = Tokenizer.from_str(tokenizer_json), dtype
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if word.isascii() and word.isalpha():
            ids = [token.id for token in self.model.tokenize(word.lower())]
        else:
            ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        if len(self) >= CACHED_WORDS:
            self.clear()
        encoded = self[word] = np.array(ids, self.dtype).tobytes()
        return encoded

    def encode(self, text: str) -> bytes:
        if text.isascii():
            text = text.lower()
        # A sentence mark before a space is a token of its own; apart from its word it saves most rare words.
        text = re.sub(r"([a-z])([.,])(?=[ \n])", r"\1 \2", text).replace("\n", " ")
        return b"".join(map(self.__getitem__, text.split(" ")))


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str, dtype: str) -> WordEncoder:
    """One per Python worker, so that later tasks find its words."""
    key = zlib.crc32(tokenizer_json.encode())
    if key not in _ENCODERS:
        _ENCODERS[key] = WordEncoder(tokenizer_json, dtype)
    return _ENCODERS[key]


def index_bytes(keys: np.ndarray, known: np.ndarray, offsets: np.ndarray) -> bytes:
    """The index file for documents with sorted ``keys`` (``known``: not null) and token ``offsets``."""
    first = known & np.concatenate([[True], (keys[1:] != keys[:-1]) | ~known[:-1]])
    hashed = PerfectHash.build(keys[first])
    places = np.zeros(first.sum(), np.int64)
    places[hashed.lookup(keys[first])] = np.flatnonzero(first)
    out = io.BytesIO()
    np.savez(out, sizes=hashed.sizes, bits=hashed.packed, fingerprints=hashed.fingerprints,
             places=places, offsets=offsets, keys=keys, known=known)
    return out.getvalue()


class TokenFile:
    """Reads one file pair."""

    def __init__(self, folder: str, name: str, id_bytes: int):
        system, path = open_folder(folder)
        index = np.load(io.BytesIO(system.open_input_file(f"{path}/{name}.index").read()))
        self.hash = PerfectHash(index["sizes"], index["bits"], index["fingerprints"])
        self.places, self.offsets, self.keys, self.known = (index[k] for k in ("places", "offsets", "keys", "known"))
        self.ids, self.dtype = system.open_input_file(f"{path}/{name}.ids"), f"<u{id_bytes}"

    def read(self, place: int) -> np.ndarray:
        """Ids of the document at a place in the file."""
        start, end = (int(x) * np.dtype(self.dtype).itemsize for x in self.offsets[place : place + 2])
        return np.frombuffer(self.ids.read_at(end - start, start), self.dtype)

    def find(self, doc_ids: np.ndarray) -> np.ndarray:
        """Places of documents by key, -1 where the file has none; the same effort for any number of documents."""
        slots = self.hash.lookup(np.asarray(doc_ids, np.int64))
        return np.where(slots >= 0, self.places[slots] if len(self.places) else -1, -1)


def _write(folder: str, tokenizer, end_id: int, id_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value, f"<u{id_bytes}")
        end = np.array([end_id], encoder.dtype).tobytes()
        keys, known, sizes = [], [], []

        def payload():
            for batch in batches:
                keys.append(batch.column("doc_id").fill_null(0).to_numpy())
                known.append(batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False))
                for text in batch.column("text"):
                    ids = encoder.encode(text.as_py() or "") + end
                    sizes.append(len(ids) // id_bytes)
                    yield ids

        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        first = next(parts := payload(), None)
        if first is None:
            return
        write_file(folder, f"{name}.ids", (x for some in ([first], parts) for x in some))
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        write_file(folder, f"{name}.index", [index_bytes(np.concatenate(keys), np.concatenate(known), offsets)])
        yield pa.RecordBatch.from_pylist([{"part": part, "name": name, "documents": len(sizes),
                                           "tokens": int(offsets[-1]), "id_bytes": id_bytes}],
                                         pa.schema([("part", pa.int32()), ("name", pa.string()), ("documents", pa.int64()),
                                                    ("tokens", pa.int64()), ("id_bytes", pa.int32())]))
    return write


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Write all documents to ``folder``, which executors share; returns the table of files.

    ``tokenizer_file`` is read once, where this function is called.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    id_bytes = 2 if max(Tokenizer.from_str(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    return store(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
                 .mapInArrow(_write(folder, shared, end_id, id_bytes), FILE_COLUMNS), "token-files")


def _read(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                file = TokenFile(folder, row["name"], row["id_bytes"])
                # Each key is looked up as a reader would; only repeats and null keys are taken in sequence.
                first = file.known & np.concatenate([[True], (file.keys[1:] != file.keys[:-1]) | ~file.known[:-1]])
                places = np.where(first, file.find(file.keys), np.arange(row["documents"]))
                sums = [zlib.crc32(file.read(place).astype("<u4").tobytes()) for place in places.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(file.keys, mask=~file.known), pa.array(row["start"] + file.offsets[places]),
                     pa.array(np.diff(file.offsets)[places]), pa.array(sums, pa.int64())],
                    names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return read


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Read all documents back: ``doc_id``, ``start`` in the sequence of all ids, ``n_tokens``, ``ids_crc32``."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return (placed.repartition(max(1, files.count())).mapInArrow(
        _read(folder), "doc_id long, start long, n_tokens long, ids_crc32 long"))
