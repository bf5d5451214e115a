import random

from fleetledger.llm import decontaminate, language_id, license_scan, line_dedup, line_quality
from pyspark.sql import functions as F


def plain_distance(pattern, text):
    """Smallest edit distance to any part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(pattern, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_the_table():
    rng = random.Random(1)
    for _ in range(300):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, 90))) for _ in range(2))
        assert decontaminate.closest_match(pattern, text)[0] == plain_distance(pattern, text)


def test_items_are_found_with_errors(spark, documents, prose):
    item = prose(30)
    wrong = item.replace(item.split()[12], "xyz").upper().replace(" ", "\n ")
    benchmark = spark.createDataFrame([(1, item), (2, prose(30, 3)), (3, None), (4, "short"), (5, item)], "item_id long, text string")
    rows = [(1, f"{prose(50, 4)} {item} end"), (2, prose(300, 5)), (3, wrong), (4, None), (5, ""), (6, "short")]
    for block in (1, 100):
        found = decontaminate.find_items(documents(rows), benchmark, items_per_block=block).collect()
        assert {(r.doc_id, r.item_id) for r in found} == {(1, 1), (1, 5), (3, 1), (3, 5), (6, 4)}
        assert all((r.distance == 0) == (r.doc_id != 3) for r in found)
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(documents(rows), benchmark).collect()) == [2, 4, 5]
    assert decontaminate.find_items(documents([]), benchmark.limit(0)).count() == 0


def test_short_items_and_the_closest_occurrence(spark, documents, prose):
    item = prose(30)
    benchmark = spark.createDataFrame([(1, "Capital of Peru?"), (2, "the end"), (3, item), (4, "")], "item_id long, text string")
    rows = [(1, "What is the capital  of Peru?"), (2, "capital of peru"), (3, "xcapital of peru? no"), (4, "the end"), (5, "see the end of it"),
            (6, f"{item.replace('a', 'b', 1)} and {item}"), (None, f"x {item}"), (None, "clean")]
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_items(documents(rows), benchmark).collect()}
    assert found == {(1, 1): 0, (4, 2): 0, (6, 3): 0, (None, 3): 0}
    left = decontaminate.drop_contaminated(documents(rows), benchmark).collect()
    assert [(r.doc_id, r.text) for r in left] == [rows[1], rows[2], rows[4], rows[7]]


def test_items_equal_a_plain_search(spark, documents):
    """Every item against every text by the full table of distances."""
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abc", k=rng.randint(1, 4)))
    items = [" ".join(word() for _ in range(25)) for _ in range(6)]

    def changed(text):
        for _ in range(rng.randint(0, 6)):
            k = rng.randrange(len(text))
            text = text[:k] + rng.choice(["", "x", "ab"]) + text[k + 1 :]
        return text

    rows = [(k, f"{word()} {changed(rng.choice(items))} {word()}") for k in range(60)]
    wanted = {(k, i): d for k, text in rows for i, item in enumerate(items)
              if (d := plain_distance(item, decontaminate.normalise(text))) <= int(len(item) * decontaminate.ERROR_RATE)}
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.distance for r in decontaminate.find_items(documents(rows), benchmark).collect()}
    assert found == wanted and len({d for d in wanted.values()}) > 2


def test_license_notices(documents, prose):
    templates = license_scan.LICENSE_TEMPLATES
    changed = templates["MIT"].replace("free of charge", "without charge").replace("\n", "\n# ")
    rows = [(k, f"{prose(70, k)}\n{text}\n{prose(70, k + 100)}") for k, text in enumerate(templates.values())]
    rows += [(500, changed), (501, None), (502, ""), (503, prose(2000)), (504, "the mit license")]
    found = {(r.doc_id, r.license) for r in license_scan.find_licenses(documents(rows)).collect()}
    assert {(k, name) for k, name in enumerate(templates)} | {(500, "MIT")} <= found
    assert not {doc_id for doc_id, _ in found} & {501, 502, 503, 504}


def test_the_best_license_of_a_passage_is_reported(documents, prose):
    gpl3 = license_scan.LICENSE_TEMPLATES["GPL-3.0-or-later"]
    gpl2, affero = gpl3.replace("version 3", "version 2"), gpl3.replace("General Public", "Affero General Public")
    lesser = gpl3.replace("General Public", "Lesser General Public").replace("program", "library").replace("version 3", "version 2.1")
    statement = "This work is licensed under the GNU General Public License, version 2."
    texts = [gpl2, affero, lesser, statement, f"{gpl2}\n{prose(90, 7)}\n{gpl3.replace('be useful', 'help')}"]
    rows = [(k, f"{prose(70, k)}\n{text}\n{prose(70, k + 100)}") for k, text in enumerate(texts)]
    found = sorted((r.doc_id, r.license) for r in license_scan.find_licenses(documents(rows)).collect())
    assert found == [(0, "GPL-2.0-or-later"), (1, "AGPL-3.0-or-later"), (2, "LGPL-2.1-or-later"), (3, "GPL-2.0 (statement)"),
                     (4, "GPL-2.0-or-later"), (4, "GPL-3.0-or-later")]


def test_common_notices_and_tags(documents, prose):
    gpl2 = license_scan.LICENSE_TEMPLATES["GPL-2.0-only"]
    texts = {"Licensed under the MIT license.": "MIT (statement)", "SPDX-License-Identifier: Apache-2.0": "Apache-2.0",
             "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0 (short)", gpl2: "GPL-2.0-only", "// SPDX-License-Identifier: MIT": "MIT",
             "licensed under the SIL Open Font License, Version 1.1": "OFL-1.1 (short)"}
    rows = [(k, f"{prose(40, k)}\n{text}\n{prose(40, k + 50)}") for k, text in enumerate(texts)] + [(90, "SPDX-License-Identifier:"), (91, prose(500))]
    found = sorted((r.doc_id, r.license) for r in license_scan.find_licenses(documents(rows)).collect())
    assert found == list(enumerate(texts.values()))
    either = documents([(1, "x\nSPDX-License-Identifier: (MIT OR GPL-2.0+ WITH Classpath-exception-2.0)\ny z"), (2, "use the WTFPL, please"), (3, "wtfpl"), (4, "wt fpl")])
    found = sorted((r.doc_id, r.license, r.first_word) for r in license_scan.find_licenses(either, {"WTFPL": "WTFPL"}).collect())
    assert found == [(1, "Classpath-exception-2.0", 1), (1, "GPL-2.0+", 1), (1, "MIT", 1), (2, "WTFPL", 2), (3, "WTFPL", 0)]


def test_languages_are_learned(documents):
    rng = random.Random(2)
    syllables = {"aa": ["the", "ing", "and", "ou"], "bb": ["ein", "sch", "ung", "ü"], "cc": ["ción", "que", "los", "ñ"]}
    text = lambda lang: " ".join("".join(rng.choices(syllables[lang], k=2)) for _ in range(40))
    rows = [(k, text(lang), lang, None) for k, lang in enumerate(["aa", "bb", "cc"] * 40)]
    model = language_id.train(documents(rows))
    odd = [(200, None, "aa", None), (201, "123 !!", None, None), (202, "", None, None), (203, text("bb") * 500, None, None)]
    tests = documents(odd + [(k, text(lang), lang, None) for k, lang in enumerate(["aa", "bb", "cc"] * 20)])
    found = {r.doc_id: r for r in tests.select("doc_id", "lang", language_id.language_of(F.col("text"), model).alias("x")).collect()}
    assert [found[k].x.lang_pred for k in (200, 201, 202, 203)] == ["und", "und", "und", "bb"]
    assert all(found[k].x.lang_pred == found[k].lang and 0.5 < found[k].x.score <= 1 for k in range(60))
    nothing = language_id.train(documents([(1, "text", None, None)]))
    assert language_id.keep_identified(documents(rows), nothing).count() == 0


def test_common_lines(documents):
    rows = [(k, f"own {k}\n  Shared LINE\t\n\nÄ") for k in range(10)] + [(20, "shared line"), (21, None), (22, "ä\nother")]
    out = {r.doc_id: r for r in line_dedup.drop_common_lines(documents(rows)).collect()}
    assert (out[3].text, out[3].n_lines, out[3].n_dropped) == ("own 3\n", 4, 2)
    assert (out[20].text, out[20].n_dropped) == ("", 1)
    assert (out[21].text, out[21].n_lines, out[21].n_dropped) == ("", 1, 0)
    assert out[22].text == "ä\nother"
    assert line_dedup.drop_common_lines(documents([])).count() == 0


def test_quality_rejects_documents_of_common_lines(documents, prose):
    menu = prose(80, 99)
    rows = [(k, f"{menu}\n{prose(10, k)}", None, "a") for k in range(12)]
    rows += [(20, f"{menu}\n{prose(10, 20)}", None, "b"), (21, prose(60, 21), None, "a"), (22, None, None, None), (23, "a b c " * 40, None, None)]
    rows += [(k, prose(90, 50), None, "a") for k in range(30, 50)]
    out = {r.doc_id: r for r in line_quality.judge_quality(documents(rows)).collect()}
    assert [k for k in out if out[k].kept] == [k for k in out if k in (20, 21) or k >= 30]
    assert [k for k in out if out[k].base_failed] == [k for k in out if k in (22, 23)]
    assert (out[23].n_repeat_words, out[23].word_chars) == (120, 120)


def test_common_lines_of_a_host_are_removed(documents, prose):
    rows = [(k, f"Home | News\n{prose(60, k)}\n\n home | news ", None, "a") for k in range(12)]
    rows += [(20, f"Home | News\n{prose(60, 20)}", None, "b"), (21, prose(60, 21), None, "a"), (22, None, None, "a")]
    out = {r.doc_id: r for r in line_quality.judge_quality(documents(rows)).collect()}
    assert len(out) == len(rows)
    assert all((out[k].text, out[k].n_dropped, out[k].kept) == (f"{prose(60, k)}\n", 2, True) for k in range(12))
    assert out[3].lost == 22 / (22 + len(prose(60, 3)))
    assert [(out[k].text, out[k].n_dropped, out[k].lost) for k in (20, 21, 22)] == [
        (rows[12][1], 0, 0), (rows[13][1], 0, 0), ("", 0, 0)]
