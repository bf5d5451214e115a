import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of documents from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def build(rows):
        full = [(*row, None, None)[:4] for row in rows]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in full], SCHEMA)
    return build


@pytest.fixture()
def prose():
    """Invented text of ``n`` words, the same for the same seed."""
    def build(n, seed=0):
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))
    return build
