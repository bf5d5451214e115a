import os
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetledger.llm import mixing, sharding, token_store, warc
from fleetledger.llm.perfect_hash import PerfectHash


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="fleetledger-llm-", dir="/tmp")


def test_perfect_hash_numbers_keys_and_rejects_others():
    keys = np.random.default_rng(0).integers(-1 << 62, 1 << 62, 50_000)
    made = PerfectHash.build(keys)
    assert sorted(made.lookup(keys)) == list(range(len(keys)))
    assert (made.lookup(keys + 1) == -1).mean() > 0.999
    assert PerfectHash.build(keys[:0]).lookup(keys[:2]).tolist() == [-1, -1]


def test_token_files_hold_every_document(documents, prose, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    odd = "It's A.B., Été Σ ΑΣ. <|endoftext|> é x\x1cy\t12,5\r\nDON'T.\n"
    rows = [(5, odd), (2, "two"), (None, "none"), (7, None), (7, "again"), (9, ""), (4, prose(3000))]
    files = token_store.write_token_files(documents(rows), path, folder)
    got = sorted(token_store.read_token_files(files, folder).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 2, 4, 5, 7, 7, 9]
    ids = lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
    sums = {(k, len(ids(t)), zlib.crc32(np.array(ids(t), "<u4").tobytes())) for k, t in rows}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in got} == sums
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    found = []
    for row in files.collect():
        file = token_store.TokenFile(folder, row["name"], row["id_bytes"])
        found += [file.read(place).tolist() for place in file.find(np.array([5, 6])) if place >= 0]
    assert found == [ids(odd)]


def test_archives_store_equal_pages_once(spark, folder):
    rows = [(3, "http://a/\r\nx y", "same"), (1, None, "same"), (2, "b", None), (4, "b", ""), (5, "b", "é\r\n\r\n" * 9), (None, "c", "same"),
            (1, None, "same")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    index = warc.write_archives(pages, folder, frame_bytes=300)
    got = sorted((str(r.page_id), r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_archives(index, folder).collect())
    assert got == [("1", "response", None, 4), ("1", "response", None, 4), ("2", "response", None, 0), ("3", "revisit", 1, 4),
                   ("4", "revisit", 2, 0), ("5", "response", None, 54), ("None", "response", None, 4)]
    entry = index.filter("page_id = 5").first()
    assert warc.read_record(folder, entry.file, entry.frame, entry.offset)["payload"].decode() == "é\r\n\r\n" * 9
    assert warc.read_archives(warc.write_archives(pages.limit(0), folder), folder).count() == 0


def test_shards_fit_and_only_large_ones_split(documents, prose):
    rows = [(k, prose(k % 50, k)) for k in range(400)] + [(1000, "x" * 9000), (7, None), (7, None), (None, "text")]
    out = sharding.assign_shards(documents(rows), 4000).collect()
    sizes = {}
    for row in out:
        sizes.setdefault(row.shard, []).append(row.shard_bytes)
    assert len(out) == len(rows)
    assert [s for s in sizes.values() if sum(s) > 4000] == [[9000]]
    below = lambda prefix: sum(sum(s) for name, s in sizes.items() if name.startswith(prefix))
    assert all(below(name[:-1]) > 4000 for name in sizes)
    assert {r.shard for r in sharding.assign_shards(documents(rows), 1 << 30).collect()} == {"root"}
    assert sharding.assign_shards(documents([]), 10).count() == 0


def test_raking_meets_all_targets_at_once():
    present = np.array([[800.0, 100.0], [50.0, 50.0]])
    drawn = mixing.rake(present, [np.array([0.7, 0.3]), np.array([0.6, 0.4])], 0.2)
    assert np.allclose(drawn.sum(axis=1), [140, 60], atol=0.1) and np.allclose(drawn.sum(axis=0), [120, 80], atol=0.1)
    assert (mixing.rake(present, [np.array([0.1, 0.9]), np.array([0.5, 0.5])], 0.9) <= present).all()


def test_sample_follows_targets(documents):
    rows = [(k, "word " * 20, "en" if k % 10 else "fr", "a" if k % 3 else None) for k in range(6000)]
    sums = documents(rows).groupBy("lang").agg(F.sum(F.length("text")).alias("tokens"))
    mixed = mixing.draw_probabilities(documents(rows), {"lang": {"en": 0.8, "fr": 0.2}}, sums, 0.4)
    taken = mixed.filter(mixing.draw(mixed)).groupBy("lang").count().collect()
    counts = {r["lang"]: r["count"] for r in taken}
    assert abs(counts["fr"] / sum(counts.values()) - 0.2) < 0.03 and abs(sum(counts.values()) - 2400) < 150
    odd = mixing.sample_mixture(documents([(1, None), (2, ""), (3, "a b")]))
    assert odd.count() == 3 and mixing.sample_mixture(documents([])).count() == 0


def test_every_source_has_its_own_target(documents):
    rows = [(k, "word " * (2000 if k < 5 else 20), "en", f"s{k:03}") for k in range(600)]
    out = mixing.sample_mixture(documents(rows), keep=0.3).collect()
    small = {round(r.draw_probability, 6) for r in out if r.doc_id >= 5}
    assert len(out) == 600 and len(small) == 1 and small.pop() > 2 * max(r.draw_probability for r in out if r.doc_id < 5)


def test_tables_are_raked_like_arrays(documents):
    rows = [(k, "word " * (1 + k % 7), "en" if k % 3 else "fr", f"s{k % 4}" if k % 5 else None) for k in range(60)]
    sums = documents(rows).groupBy("lang", "source").agg(F.sum(F.length("text")).alias("tokens"))
    targets = {"lang": {"en": 0.5, "fr": 0.5}, "source": {"s0": 0.4, "s1": 0.3, "s2": 0.3}}
    local, spread = ({r.doc_id: r.draw_probability for r in mixing.draw_probabilities(
        documents(rows), targets, sums, 0.3, most_local=most).collect()} for most in (100, 0))
    assert len(set(local.values())) > 5 and all(abs(local[k] - spread[k]) < 1e-6 for k in range(60))
