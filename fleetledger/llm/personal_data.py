"""Find mail addresses, IP addresses, card numbers and phone numbers in texts.

Strict rules find what is written in the usual form; such spans always count. Looser patterns propose
more: "jane (at) mail (dot) org", "10[.]1[.]2[.]3", national phone numbers, cards in unusual groups.
Whether these are personal data is decided without labelled examples. Four labelers vote for or
against every span, or abstain: its form (checksums, ranges, grouping), lists of known prefixes and
domains, words around it, and what it touches. Expectation-maximisation over how often each combination of
votes occurs in the whole corpus estimates how reliable each labeler is, and with it how likely each
combination is right. A logistic classifier learns these likelihoods from at most ``SPANS_PER_PATTERN`` spans
of each combination, chosen by a hash, and also sees the shape of a span and its neighbour words. It
judges every proposed span.

Texts are read once; later steps read a table of spans without texts. Defined cases: a null text has
no spans; positions are code points; every row is a document; proposed spans never overlap strict ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetledger.llm.scratch import store

KINDS = ("email", "ip", "card", "phone")
FEATURES = 1 << 11
SPANS_PER_PATTERN = 200
MIN_SCORE = 0.9
CONTEXT_CHARS = 40
# Log odds that each labeler's vote adds before anything was counted. A wrong check digit or range says most.
FIRST_TRUST = np.array([5.0, 1.5, 1.5, 1.5])

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
AT = re.compile(r"@|\x20?[\[({]\x20?at\x20?[\])}]\x20?", re.I)
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
SPELLED_DOMAIN = re.compile(r"[A-Za-z0-9-]{1,63}(?:(?:\.|\x20?[\[({]\x20?dot\x20?[\])}]\x20?)[A-Za-z0-9-]{1,63})+", re.I)
NUMBER_REGION = re.compile(r"[+0-9][\x20()\[\].+0-9-]*")
STRICT_NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
LOOSE_IP = re.compile(r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]|\(\.\)|\x20\.\x20?)[0-9]{1,3}){3}(?![0-9])")
LOOSE_NUMBER = re.compile(r"\+?[0-9](?:[\x20().-]{0,3}[0-9])++")
GROUPED = re.compile(r"\(?[0-9]{2,4}\)?(?:[\x20.-][0-9]{2,4}){2,}")

# Gazetteers: common top-level domains, issuer prefixes of cards, and country calling codes.
TOP_DOMAINS = set("com org net edu gov io info biz dev app eu fr de es it uk us ca ch at be nl pt pl mg br mx ar jp in au example".split())
ISSUERS = re.compile(r"4|5[1-5]|2[2-7]|3[47]|6011|65|35")
CALLING_CODES = re.compile(r"\+?(?:1|7|20|27|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|2[1-69][0-9]|3[578][0-9])|0[1-9]")
# Words that announce each kind of data, and words that announce another number.
CUES = {
    "email": "mail email courriel correo contact kontakt write schreiben",
    "ip": "ip server host address adresse login client",
    "card": "card visa mastercard amex carte tarjeta karte credit paid",
    "phone": "phone tel tél telephone téléphone telefon teléfono mobile mobil portable call fax appeler anrufen llamar whatsapp",
}
CUES = {kind: set(words.split()) for kind, words in CUES.items()}
OTHER_NUMBERS = set("order invoice ref reference isbn issn version id no nr token hash sha serial article item sku tracking commande facture "
                    "bestellung rechnung pedido factura total price".split())


def passes_luhn(digits: str) -> bool:
    """The check digit rule of payment cards."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(2 * int(d) - 9 * (d > "4") for d in even)) % 10 == 0


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


def _in_range(address: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in re.findall("[0-9]+", address))


def _is_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return _in_range(value)
    count = len(digits := _digits(value))
    return 12 <= count <= 19 and passes_luhn(digits) if kind == "card" else 9 <= count <= 15


def find_spans(text: str) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, int]]]:
    """Strict and proposed spans as (start, kind, end); ``kind`` is a place in ``KINDS``.

    Each search moves forward only, so the effort is in proportion to the text, whatever it holds.
    """
    strict, proposed = [], []
    free = previous = 0  # where a match may start; the local part holds no earlier @
    for at in AT.finditer(text):
        usual = at.group() == "@"
        domain = (DOMAIN if usual else SPELLED_DOMAIN).match(text, at.end())
        low = max(free, previous)
        start = low + len(text[low : at.start()].rstrip(LOCAL_PART))
        previous = at.end()
        if domain and start < at.start():
            (strict if usual else proposed).append((start, 0, domain.end()))
            free = domain.end() if usual else free
    for region in NUMBER_REGION.finditer(text):
        begin, end = region.span()
        if end - begin < 7:
            continue
        for kind, pattern in STRICT_NUMBERS.items():
            strict += [(m.start(), KINDS.index(kind), m.end()) for m in pattern.finditer(text, begin, end) if _is_valid(kind, m.group())]
        proposed += [(m.start(), 1, m.end()) for m in LOOSE_IP.finditer(text, begin, end)]
        for m in LOOSE_NUMBER.finditer(text, begin, end):
            if 8 <= (count := len(_digits(m.group()))) <= 19:
                proposed.append((m.start(), 3 if count < 12 or m.group()[0] in "+0" and count < 16 else 2, m.end()))
    strict.sort()
    taken, kept = sorted((start, end) for start, _, end in strict), []
    place = reach = 0
    for start, kind, end in sorted(proposed, key=lambda span: (span[0], span[1])):
        while place < len(taken) and taken[place][0] < end:
            reach, place = max(reach, taken[place][1]), place + 1
        if start >= reach:
            kept.append((start, kind, end))
            reach = end
    return strict, kept


def votes(kind: str, value: str, before: str, after: str) -> tuple[int, int, int, int]:
    """Votes of the four labelers: 1 for personal data, -1 against, 0 for no opinion."""
    digits = _digits(value)
    if kind == "email":
        form, listed = 1, value.rsplit(".", 1)[-1].rsplit(" ", 1)[-1].lower() in TOP_DOMAINS
    elif kind == "ip":
        form, listed = 1 if _in_range(value) else -1, 0 < int(digits[:1] or 0) and not value.startswith("127")
    elif kind == "card":
        form, listed = 1 if passes_luhn(digits) else -1, bool(ISSUERS.match(digits))
    else:
        form = 1 if value.startswith("+") or GROUPED.search(value) else -1
        listed = bool(CALLING_CODES.match(value))
    near = {word.lower() for word in re.findall(r"[^\W\d_]+", f"{before} {after}")}
    context = 1 if near & CUES[kind] else -1 if near & OTHER_NUMBERS else 0
    touches = bool(re.search(r"[\w\"'=/#.-]$", before) or re.match(r"[\w\"'=/]", after))
    return form, 1 if listed else -1, context, -1 if touches else 0


def features(kind: str, value: str, before: str, after: str, opinion: tuple[int, ...]) -> list[int]:
    """Places of the features that are present: votes, shape, and neighbour words of a span."""
    shape = re.sub("[0-9]", "9", re.sub("[A-Za-z]+", "a", value))[:40]
    words = [*re.findall(r"[^\W\d_]+", before)[-2:], *re.findall(r"[^\W\d_]+", after)[:1]]
    present = [f"vote {k} {v}" for k, v in enumerate(opinion)] + [f"shape {shape}"] + [f"word {word.lower()}" for word in words]
    return sorted({zlib.crc32(f"{kind} {feature}".encode()) % FEATURES for feature in present})


SPANS = "array<struct<start: int, kind: int, end: int, strict: boolean, pattern: int, features: array<int>>>"


def _describe(text: str) -> list[dict]:
    out = []
    for spans, strict in zip(find_spans(text), (True, False)):
        for start, kind, end in spans:
            value, before, after = text[start:end], text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS]
            opinion = votes(KINDS[kind], value, before, after)
            pattern = sum((vote + 1) * 3**k for k, vote in enumerate(opinion)) + 81 * kind
            out.append({"start": start, "kind": kind, "end": end, "strict": strict, "pattern": pattern,
                        "features": features(KINDS[kind], value, before, after, opinion)})
    return sorted(out, key=lambda span: (span["start"], span["kind"]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32()), ("strict", pa.bool_()),
                      ("pattern", pa.int32()), ("features", pa.list_(pa.int32()))])
    for batch in batches:
        spans = [_describe(text.as_py() or "") for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(span))], names=["doc_id", "spans"])


def estimate(patterns: dict[int, tuple[int, int]], rounds: int = 100) -> dict[int, float]:
    """How likely the spans of each vote pattern are personal data.

    ``patterns``: number of spans, and how many of them are strict. Strict spans are known to be personal data.
    The reliabilities start from ``FIRST_TRUST``, which weighs as much as the spans of the kind together;
    votes are independent given the truth.
    """
    likely: dict[int, float] = {}
    for kind in range(len(KINDS)):
        keys = [key for key in sorted(patterns) if key // 81 == kind]
        if not keys:
            continue
        seen = np.array([[key // 3**k % 3 for k in range(4)] for key in keys])
        total, strict = np.array([patterns[key] for key in keys], float).T
        chance = 1 / (1 + np.exp(-((seen - 1) @ FIRST_TRUST)))
        for _ in range(rounds):
            true = strict + (total - strict) * chance
            odds = np.full(len(keys), np.log((true.sum() + 1) / ((total - true).sum() + 1)))
            for k in range(4):
                # Votes -1, 0 and 1 on true and on other spans, with the first belief as pseudo-counts.
                belief = np.exp(np.array([-1, 0, 1]) * FIRST_TRUST[k] / 2)
                belief *= total.sum() / belief.sum()
                rates = [np.bincount(seen[:, k], true, 3) + belief, np.bincount(seen[:, k], total - true, 3) + belief[::-1]]
                odds += np.log(rates[0] / rates[0].sum() / (rates[1] / rates[1].sum()))[seen[:, k]]
            chance = 1 / (1 + np.exp(-odds))
        likely.update(zip(keys, chance.tolist()))
    return likely


def fit(rows: list[list[int]], wanted: np.ndarray, weight: np.ndarray, rounds: int = 300, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression on sparse binary features and likelihoods in place of labels; the last weight is the offset."""
    weights = np.zeros(FEATURES + 1)
    if not rows:
        return weights
    row = np.repeat(np.arange(len(rows)), [len(r) + 1 for r in rows])
    place = np.concatenate([[*r, FEATURES] for r in rows])
    weight, speed = weight / weight.sum(), np.zeros(FEATURES + 1)
    for _ in range(rounds):
        score = 1 / (1 + np.exp(-np.bincount(row, weights[place], len(rows))))
        slope = np.bincount(place, ((score - wanted) * weight)[row], FEATURES + 1) + ridge * weights
        speed = 0.9 * speed - slope
        weights += speed
    return weights


def find_personal_data(documents: DataFrame, min_score: float = MIN_SCORE, spans_per_pattern: int = SPANS_PER_PATTERN) -> DataFrame:
    """``doc_id`` and ``spans`` of every document: start, kind, end (exclusive), strict, and the classifier's ``score``."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = store(texts.mapInArrow(_scan, f"doc_id long, spans {SPANS}"), "personal-data")
    single = found.select("doc_id", F.explode("spans").alias("span")).select("doc_id", "span.*")
    # One row for each of at most 4 x 81 combinations of votes.
    patterns = {r.pattern: (r.n, r.strict) for r in single.groupBy("pattern").agg(
        F.count("*").alias("n"), F.count_if("strict").alias("strict")).collect()}
    likely = estimate(patterns)
    part = F.lit(0.0)
    if patterns:
        part = F.create_map(*[F.lit(x) for key, (n, _) in patterns.items() for x in (key, spans_per_pattern / n)])[F.col("pattern")]
    even = F.pmod(F.xxhash64("doc_id", "start"), F.lit(1 << 40)) / float(1 << 40)
    sample = sorted(single.filter(even < part).select("pattern", "strict", "features").collect())
    wanted = np.array([1.0 if r.strict else likely[r.pattern] for r in sample])
    weight = np.array([max(1.0, patterns[r.pattern][0] / spans_per_pattern) for r in sample]) ** 0.5
    weights = ",".join(map(repr, fit([r.features for r in sample], wanted, weight).tolist()))
    weights = F.split(F.lit(weights), ",").cast("array<double>")
    total = lambda places: F.aggregate(places, F.get(weights, F.lit(FEATURES)), lambda sum_, k: sum_ + F.get(weights, k))
    scored = F.transform("spans", lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), s["strict"].alias("strict"),
        (1 / (1 + F.exp(-total(s["features"])))).alias("score")))
    return found.select("doc_id", F.filter(scored, lambda s: s["strict"] | (s["score"] >= min_score)).alias("spans"))


def count_kind(spans: Column, kind: str) -> Column:
    """Number of spans of one kind."""
    # The function has one parameter only: Spark passes a second one the place in the array.
    return F.size(F.filter(spans, lambda s: s["kind"] == KINDS.index(kind))).cast("long")


def spans_text(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
