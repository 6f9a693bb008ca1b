"""Small made-up text tables with odd rows."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, note string"


@pytest.fixture(scope="session")
def texts():
    """Ids and texts: copies, near copies, shared passages, odd characters, long, empty and null texts."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(600)]

    def prose(n: int) -> str:
        return " ".join(rng.choice(words) for _ in range(n))

    base, passage = prose(120), prose(30)
    edited = base.split(" ")
    edited[60] = "changed"
    made = [base, base.replace(" ", "\n", 3), " ".join(edited), base.upper(), passage, prose(40) + " " + passage + " " + prose(40)]
    made += [prose(20) + "\t" + passage, "", None, " \n ", "one two", "One Two", "naïve 語 🙂 it's  2024!!", "a" * 3000, prose(9000)]
    made += [prose(rng.randint(1, 200)) for _ in range(25)]
    return dict(enumerate(made, 3))


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", "web", None, "extra") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCUMENTS)
