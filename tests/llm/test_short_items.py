"""Benchmark items of all lengths are found, against a search of every item in every text."""

import numpy as np

from segmint.llm import decontamination

SIZES = [1, 2, 3, 5, 6, 8, 10, 12, 15, 20, 25, 40, 60]


def _common(item, text):
    """Longest common subsequence, by the usual table."""
    above = np.zeros(len(text) + 1, int)
    for word in item:
        row = above.copy()
        row[1:] = np.maximum(above[1:], above[:-1] + (np.array(text) == word))
        above = np.maximum.accumulate(row)
    return above[-1]


def _planted(reworded: float, seed: int, each: int = 12):
    """Made-up texts with one item each, of whose words a share is replaced."""
    rng = np.random.default_rng(seed)
    odds = 1 / np.arange(1, 3001)
    items, texts = {}, {}
    for size in SIZES:
        for _ in range(each):
            i = len(items)
            item, around = (rng.choice(3000, n, p=odds / odds.sum()) for n in (size, 120))
            item[0] += 3000 * (size < 4)  # very short items have a rare word
            put = item.copy()
            put[rng.choice(size, int(size * reworded), replace=False)] = rng.integers(3000, size=int(size * reworded))
            at = rng.integers(120)
            items[i], texts[i] = item, np.concatenate([around[:at], put, around[at:]])
    return items, texts


def _written(words):
    return " ".join(f"w{word}" for word in words)


def test_items_of_all_lengths_are_found(spark):
    for reworded in (0.0, 0.25):
        items, texts = _planted(reworded, seed=11)
        docs = spark.createDataFrame([(i, _written(t)) for i, t in texts.items()], "doc_id long, text string").repartition(2)
        benchmark = spark.createDataFrame([(i, _written(t)) for i, t in items.items()], "item_id long, text string")
        found = {(r.doc_id, r.item_id): r.overlap for r in decontamination.find_contamination(docs, benchmark).collect()}
        for size in SIZES:
            own = [i for i in items if len(items[i]) == size]
            assert np.mean([(i, i) in found for i in own]) >= 0.9, (size, reworded)
        for (doc, item), share in found.items():
            assert share >= decontamination.COMMON_SHARE
            assert _common(items[item], texts[doc]) >= round(share * len(items[item]))


def test_long_item_without_its_end_is_found(spark):
    _, texts = _planted(0.0, seed=12, each=20)
    item = np.arange(5000, 5040)
    texts |= {1000: np.concatenate([texts[0], item[:32]]), 1001: np.concatenate([item[:20], texts[1]])}
    docs = spark.createDataFrame([(i, _written(t)) for i, t in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(5, _written(item))], "item_id long, text string")
    assert [(r.doc_id, r.item_id, r.overlap) for r in decontamination.find_contamination(docs, benchmark).collect()] == [(1000, 5, 0.8)]
