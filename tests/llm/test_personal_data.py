"""All addresses and numbers are made up for the tests."""

import random
import re

from fleetledger.llm import personal_data, queries
from fleetledger.llm.personal_data import KINDS, find_spans


def plain_spans(text):
    """The strict rules, pattern by pattern."""
    def luhn(digits):
        doubled = [2 * int(d) if k % 2 else int(d) for k, d in enumerate(reversed(digits))]
        return sum(v - 9 if v > 9 else v for v in doubled) % 10 == 0

    digits = lambda value: re.sub("[^0-9]", "", value)
    rules = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(part) <= 255 for part in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(digits(v)) <= 15)]
    return sorted((m.start(), kind, m.end()) for kind, (pattern, valid) in enumerate(rules)
                  for m in re.finditer(pattern, text) if valid(m.group()))


def test_strict_spans_equal_the_plain_patterns():
    rng = random.Random(5)
    for alphabet in ("ab@.-_1", "0123 .-+()", "12.", "1234567890 -", "a@.b(at) [1", "+12 ().-", "12.345+ @a-é"):
        for _ in range(4000):
            text = "".join(rng.choices(alphabet, k=rng.randint(0, 60)))
            assert find_spans(text)[0] == plain_spans(text), text


def test_long_runs_take_no_longer_than_their_length():
    for run in ("a", "1", "1.", "@", "a@", "+1", "(at)"):
        find_spans(run * 300_000)


def _card(rng, valid):
    digits = "4" + "".join(rng.choices("0123456789", k=14))
    check = next(d for d in "0123456789" if personal_data.passes_luhn(digits + d))
    return digits + (check if valid else str((int(check) + 3) % 10))


def test_other_spellings_are_found_and_other_numbers_left(documents, prose):
    rng = random.Random(6)
    rows = []
    for k in range(300):
        given = [f"mail x{k}@mail.example.com", f"+1 (212) 555-{k:04}", f"10.1.2.{k % 250}", _card(rng, True), _card(rng, False)]
        rows.append((k, f"{prose(8, k)} {given[k % 5]} {prose(8, k + 1)}"))
    odd = ["write to jane.doe (at) mail (dot) org please", "server 10[.]1[.]2[.]3 is down", "call 034 12 345 67 now", "order 4520 1182 0032 9912 of",
           'token = "4f0012345678901290ab"', None, "", "no data here"]
    rows += [(1000 + k, text) for k, text in enumerate(odd)]
    out = {r.doc_id: r.spans for r in personal_data.find_personal_data(documents(rows)).collect()}
    assert len(out) == len(rows)
    for doc_id, text in rows:
        assert [(s.start, s.kind, s.end) for s in out[doc_id] if s.strict] == plain_spans(text or "")
    found = {k: [(KINDS[s.kind], odd[k][s.start : s.end]) for s in out[1000 + k]] for k in range(len(odd))}
    assert found[0] == [("email", "jane.doe (at) mail (dot) org")]
    assert found[1] == [("ip", "10[.]1[.]2[.]3")] and found[2] == [("phone", "034 12 345 67")]
    assert not any(found[k] for k in range(3, 8))
    assert not any(out[k] for k in range(4, 300, 5))  # numbers with a wrong check digit


def test_spans_are_counted_by_kind(spark, documents, scratch):
    texts = ["1.2.3.4 and 5.6.7.8", "a@b.org, c@d.org, e@f.org", "4111 1111 1111 1111", "+49 30 1234567 or 9.9.9.9", None]
    documents(list(enumerate(texts))).write.parquet(f"{scratch}/documents.parquet")
    found = queries.personal_data_spans(spark, scratch).orderBy("doc_id").collect()
    assert [(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in found] == [
        (0, 2, 0, 0), (3, 0, 0, 0), (0, 0, 1, 0), (0, 1, 0, 1), (0, 0, 0, 0)]


def test_no_documents(documents):
    assert personal_data.find_personal_data(documents([])).count() == 0
    assert personal_data.find_personal_data(documents([(1, None)])).first().spans == []


def test_reliabilities_are_estimated():
    # Votes as digits -1, 0, 1 -> 0, 1, 2: form, list, context, neighbours.
    pattern = lambda *votes: sum((v + 1) * 3**k for k, v in enumerate(votes)) + 81 * 2
    likely = personal_data.estimate({pattern(1, 1, 0, 0): (500, 500), pattern(-1, 1, 0, 0): (300, 0), pattern(-1, -1, 0, 0): (300, 0),
                                     pattern(1, 1, 1, 0): (40, 20)})
    assert likely[pattern(1, 1, 1, 0)] > 0.95 and likely[pattern(-1, -1, 0, 0)] < 0.1 and likely[pattern(-1, 1, 0, 0)] < 0.5
