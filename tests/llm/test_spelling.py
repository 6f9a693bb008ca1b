"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from segmint.llm import spelling


def one_edit_apart(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def grouped_by_all_pairs(texts: list[str | None]) -> dict:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    runs = [w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    n = {w: c for w, c in Counter(runs).items() if len(w) >= 6 and c >= 5}
    near = {w: [o for o in n if one_edit_apart(w, o)] for w in n}
    form = {w: min(others, key=lambda o: (-n[o], o), default=None) for w, others in near.items()}
    form = {w: o if o and n[o] >= 5 * n[w] else None for w, o in form.items()}

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_texts() -> list[str | None]:
    """Words of few letters, so that many are near each other, with chains of ever more frequent forms."""
    rng = random.Random(8)
    words = ["".join(rng.choices("abcÉé", k=rng.randint(5, 9))) for _ in range(500)]
    words += [w[:i] + rng.choice("abcé") + w[i + rng.randint(0, 1) :] for w in words for i in [rng.randint(0, len(w))]]
    texts = [" ".join(rng.choices(words, weights=[5 ** rng.randint(0, 4) for _ in words], k=400)) for _ in range(150)]
    texts.append(" ".join(["chainab"] * 5 + ["chainabc"] * 30 + ["chainabcd"] * 200))
    return texts + ["Abcdefgh " * 200 + "abcdefg1" * 30 + "bcdefgh " * 6, "a" * 2000, "aaaaaa " * 5 + "aaaaaaa " * 25, "", None]


def test_variants_equal_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    rows = spark.createDataFrame([(t, "extra", 1) for t in texts], "text string, word string, n long").repartition(4)
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling.group_variants(rows).collect()}
    expected = grouped_by_all_pairs(texts)
    assert got == expected
    assert any(form and root != form for form, root, *_ in expected.values())


def test_no_texts_hold_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.group_variants(spark.createDataFrame([(None,), ("short",)], "text string")).count() == 0


def test_pivots_are_disjoint_and_as_rare_as_possible():
    rng = random.Random(9)
    for _ in range(300):
        word = "".join(rng.choices("abcd", k=rng.randint(6, 12)))
        frequency = {gram: rng.randint(1, 9) for gram in spelling.bigrams(word)}
        prefix = spelling.prefix_of(word, frequency)
        left, right = spelling.pivots_of(prefix)
        assert left[2] + 2 <= right[2]
        assert left[0] + right[0] == min(a[0] + b[0] for a in prefix for b in prefix if a[2] + 2 <= b[2])
