import random
import re
from collections import Counter

from fleetledger.llm import collocations


def plain_collocations(rows, min_count, covered=80, top=2000):
    """Every phrase counted in a dictionary, every longer phrase searched for every shorter one."""
    counts, out = {}, []
    for _, text, lang, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            found.update(tuple(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        frequent = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= min_count}
        inside = lambda short, long: any(long[i : i + len(short)] == short for i in range(len(long) - len(short) + 1))
        judged = []
        for phrase, a in frequent.items():
            if not any(len(p) > len(phrase) and inside(phrase, p) and 100 * n >= covered * a for p, n in frequent.items()):
                score, k = min((2000000 * a // (found[phrase[:k]] + found[phrase[k:]]), k) for k in range(1, len(phrase)))
                judged.append((-score, -a, " ".join(phrase).encode(), found[phrase[:k]], found[phrase[k:]]))
        n = sum(a for phrase, a in found.items() if len(phrase) == 1)
        out += [(lang, rank, phrase.decode(), -a, l, r, n, -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(judged)[:top], 1)]
    return sorted(out)


def _rows(seed, count):
    rng = random.Random(seed)
    words = ["New", "york", "city", "hall", "été", "de", "de", "la", "x" * 30, "日本", "a b"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "; "]
    text = lambda: "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
    return [(k, text(), rng.choice(["en", "en", "fr", None, "und"]), None) for k in range(count)]


def test_phrases_equal_a_plain_count(documents):
    rows = _rows(1, 150) + [(900, None, "en", None), (901, "", None, None), (902, "  .\n", "de", None), (903, "de " * 5000, "fr", None),
                            (904, "only just often, " * 8 + "only just often, the end. " * 7, "es", None), (905, "only just " * 8, "es", None)]
    for top in (2000, 7):
        found = collocations.find_collocations(documents(rows), min_count=8, top=top).collect()
        assert sorted(tuple(r) for r in found) == plain_collocations(rows, 8, top=top)


def test_small_blocks_ranges_and_flushes_change_nothing(documents, monkeypatch):
    rows = _rows(2, 80)
    table = documents(rows).coalesce(1)
    monkeypatch.setattr(collocations, "PHRASES_PER_RANGE", 3)
    found = collocations.find_collocations(table, min_count=5).collect()
    assert sorted(tuple(r) for r in found) == plain_collocations(rows, 5)
    import pyarrow as pa
    batch = pa.RecordBatch.from_pydict({"lang": [r[2] or "und" for r in rows], "text": [r[1] for r in rows]})
    counts = [Counter(), Counter()]
    for limit, seen in zip((50, 1 << 21), counts):
        for lang, raw in collocations.text_blocks(batch, limit):
            block = collocations.Words(lang, raw)
            seen.update((lang, block.text(k)) for k in range(len(block.starts)))
    assert counts[0] == counts[1]


def test_automata_share_states_and_add_up():
    rng = random.Random(3)
    shards = [Counter(tuple(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(300)) for _ in range(3)]
    total = [0, {}]
    for shard in shards:
        automaton = collocations.Automaton(sorted(shard.items()))
        assert automaton.codes[-1] >= 0 and len(automaton.words) == 3
        collocations.unite(total, list(automaton.words), automaton.codes)
    read = {}

    def walk(node, phrase):
        for word, child in node[1].items():
            read[(*phrase, word)] = child[0]
            walk(child, (*phrase, word))

    walk(total, ())
    assert {phrase: n for phrase, n in read.items() if n} == dict(sum(shards, Counter()))


def test_no_documents(documents):
    assert collocations.find_collocations(documents([])).count() == 0
