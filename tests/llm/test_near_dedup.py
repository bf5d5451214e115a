import numpy as np
import pyarrow as pa

from fleetledger.llm.graph import components
from fleetledger.llm.near_dedup import keep_one_of_each_class, near_duplicate_classes, signatures
from fleetledger.llm.sieve import split_by_keys
from fleetledger.llm.words import multisets, shingle_hashes, word_hashes


def test_words_end_at_texts_and_ignore_case():
    hashes, first = word_hashes(pa.array(["One two", None, "", "two  ONE\n", "one"]))
    assert first.tolist() == [0, 2, 2, 2, 4, 5]
    one, two, *rest = hashes.tolist()
    assert rest == [two, one, one] and one != two


def test_signatures_estimate_weighted_similarity(prose):
    """Agreement equals the overlap of multisets, also where shingles repeat many times."""
    once, often = prose(60, 1), prose(60, 2)
    texts = pa.array([f"{once} " + f"{often} " * 9, f"{once} " + f"{often} " * 6])
    size = 4096
    hashes, bounds = shingle_hashes(texts)
    keys, counts = multisets(hashes, bounds)
    found = signatures(keys, counts, 2, size)
    a, b = (dict(zip((keys & np.uint64((1 << 48) - 1))[side], counts[side])) for side in (keys >> np.uint64(48) == k for k in (0, 1)))
    both = {*a, *b}
    wanted = sum(min(a.get(k, 0), b.get(k, 0)) for k in both) / sum(max(a.get(k, 0), b.get(k, 0)) for k in both)
    assert abs((found[0] == found[1]).mean() - wanted) < 0.04


def test_classes(documents, prose):
    text = prose(200)
    changed = text.split()
    changed[100] = "changed"
    rows = [(5, text), (3, text), (9, " ".join(changed)), (7, prose(200, 1)), (8, None), (10, ""), (11, " \n"),
            (12, "short text"), (13, "short text"), (14, "short"), (None, text), (None, None), (20, prose(20_000, 2))]
    classes = {(r.doc_id, r.class_id) for r in near_duplicate_classes(documents(rows)).collect()}
    assert classes == {(5, 3), (3, 3), (9, 3), (7, 7), (8, 8), (10, 10), (11, 11), (12, 12), (13, 12), (14, 14),
                       (None, 3), (None, None), (20, 20)}


def test_links_join_through_others(documents, prose):
    """Neighbours in a row of versions overlap enough, the first and the last don't."""
    words = prose(400).split()
    rows = [(k, " ".join(words[15 * k : 15 * k + 250])) for k in range(8)]
    assert {r.class_id for r in near_duplicate_classes(documents(rows)).collect()} == {0}


def test_one_document_stays(documents, prose):
    rows = [(1, prose(100)), (1, prose(100)), (2, prose(100)), (3, prose(100, 5)), (None, prose(100))]
    kept = keep_one_of_each_class(documents(rows))
    assert kept.columns == documents(rows).columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "None"]
    assert keep_one_of_each_class(documents([])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(50)] + [(101, 100)], "a long, b long")
    assert {(r.node, r.component) for r in components(links).collect()} == {(k, 0) for k in range(51)} | {(100, 100), (101, 100)}


def test_sieve_loses_no_key_and_no_row(spark):
    rows = spark.range(-5000, 5000).selectExpr("id", "if(id % 7 = 0, null, id) key")
    wanted = spark.createDataFrame([(k,) for k in range(-3000, 3000, 11)] + [(None,), (1 << 40,)], "k long")
    maybe, never = ({r.id for r in part.collect()} for part in split_by_keys(rows, "key", wanted))
    present = {k for k in range(-3000, 3000, 11) if k % 7}
    assert present <= maybe and len(maybe) < len(present) + 20
    assert not maybe & never and len(maybe) + len(never) == 10_000
    assert split_by_keys(rows, "key", wanted.limit(0))[1].count() == 10_000
