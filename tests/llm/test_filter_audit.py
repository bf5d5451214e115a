import re
from itertools import permutations

from fleetledger.llm import filter_audit


def plain_audit(rows, good, toxic):
    """All orders applied one by one, as a loop over documents."""
    failures = []
    for doc_id, text, _, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        rules = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any(i < doc_id and (t or "") == text for i, t, _, _ in rows)}
        failures.append((doc_id, source or "", {name for name, failed in rules.items() if failed}))
    out, shapley = {}, {}
    for part in {part for _, part, _ in failures}:
        for order in permutations("ABCDE"):
            left = [(i, f) for i, p, f in failures if p == part]
            everyone = left
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = sum(name in f for _, f in everyone)
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in everyone),
                                                   len(set(gone) & good), len(set(gone) & toxic))
    return {key: (*counts, shapley[key[0], key[1][key[2] - 1]]) for key, counts in out.items()}


def test_every_order_equals_a_plain_loop(spark, documents, prose):
    clean = [prose(60, seed) for seed in range(4)]
    texts = [*clean, clean[0], clean[0].upper(), "short", "short", "a | b", None, "", " \t", "ä " * 70, f"{clean[1]} #", clean[2] + " x" * 80,
             "LOUD " * 60, "LOUD " * 60]
    rows = [(k, text, None, [None, "a", "", "b"][k % 4]) for k, text in enumerate(texts)]
    labels = [(0, 1, 0), (4, 1, 0), (5, 0, 1), (6, 1, 1), (7, None, 1), (99, 1, 1)]
    failures = filter_audit.text_failures(documents(rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    found = filter_audit.audit_filters(failures).collect()
    assert len(found) == 3 * 120 * 5
    assert {tuple(r[:3]): tuple(r[3:]) for r in found} == plain_audit(rows, {0, 4, 6}, {5, 6, 7})


def test_no_documents_and_no_ids(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_filters(filter_audit.text_failures(documents([]), labels)).count() == 0
    rows = [(None, "same"), (None, "same"), (1, "same"), (1, "same"), (2, "same")]
    assert filter_audit.text_failures(documents(rows), labels).filter("E").count() == 1


def test_orders_over_an_edge():
    edges = filter_audit.lattice("abc")
    assert len(edges) == 12 and sum(orders for _, _, orders in edges) == 6 * 3
    assert {(state, k): orders for state, k, orders in edges}[0, 0] == 2
