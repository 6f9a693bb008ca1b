"""Collocations against counting every phrase of every piece."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from segmint.llm import collocations

ROWS = "lang string, text string, phrase string, n long"


def mined_by_counting(rows: list[tuple], min_count: int, max_words: int, best: int) -> set[tuple]:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    f, total = defaultdict(Counter), Counter()
    for lang, text, *_ in rows:
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = [w for w in re.split("[ \t]+", piece) if w]
            total[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    out = set()
    for lang, counts in f.items():
        frequent = {p: a for p, a in counts.items() if a >= min_count and len(p) > 1}
        inside = {q[i:j] for q, a in frequent.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1) if j - i < len(q) and a >= frequent[q[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:best], 1):
            out.add((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, with fixed phrases, copies, repeated words, odd spaces and a missing language."""
    rng = random.Random(3)
    words = ["the", "The", "of", "é", "語", "a", "cat", "mat", "sat", "1"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", " ! "]
    made = []
    for i in range(400):
        text = "".join(rng.choice(words) + rng.choice(gaps) for _ in range(rng.randint(0, 60)))
        text += rng.choice(["", "once upon a time there ", "Once  upon\ta time", "new york new york new york"])
        made.append((rng.choice(["en", "en", "fr", None, "und"]), text, "extra", i))
    return made + [("en", "copied text of the hour", "extra", 0)] * 30 + [("fr", None, None, None), ("de", "", None, None), ("en", "a " * 3000, None, None)]


@pytest.mark.parametrize("best", [2000, 7])
def test_collocations_equal_counting_all_phrases(spark, rows, best):
    docs = spark.createDataFrame(rows, ROWS).repartition(4)
    got = {tuple(r) for r in collocations.mine_collocations(docs, min_count=12, best=best).collect()}
    expected = mined_by_counting(rows, 12, 5, best)
    assert got == expected
    assert {"en", "fr", "und"} <= {r[0] for r in expected}


def test_no_texts_have_no_collocations(spark):
    assert collocations.mine_collocations(spark.createDataFrame([], ROWS)).count() == 0


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    """Counts as large as those of a huge corpus, in place of real ones."""
    n = 3_000_000_000_000_000
    counted = [("en", "", None, n), ("en", "", "x", n // 7), ("en", "", "y", n // 11), ("en", "x", "y", n // 13)]
    monkeypatch.setattr(collocations, "count_phrases", lambda docs, *_: spark.createDataFrame(counted, "lang string, prefix string, next string, n long"))
    row = collocations.mine_collocations(None).first()
    assert row.score == 1000 * (n // 13) * n // ((n // 7) * (n // 11))
