"""Near-duplicate documents: Jaccard similarity of word shingles, joined by shared rare shingles.

Two documents are linked when their shingle sets overlap enough. The join follows
T-occurrence search with long and short inverted lists: a document is only entered in
the lists of its rarest shingles, just so many that two linked documents must meet in
one of them; the long lists of its frequent shingles are never merged, but probed when
a candidate pair is checked. Documents with the same set are one candidate, and pairs
already connected through others aren't checked again, so a large group of copies
costs a few checks per copy instead of one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.components import connected_components
from segmint.llm.row_ids import judged_by_row
from segmint.llm.staging import id_list, staged
from segmint.llm.text_arrays import Words, find_words, mix, summed_over_words, text_blocks

SHINGLE_WORDS = 5
#: Linked when 100 * intersection >= PERCENT * union.
PERCENT = 80
#: Shingles are ranked by how many fall into the same one of this many counters.
COUNTER_BITS = 20
WORD_FACTORS = [np.uint64((0x9E3779B97F4A7C15 * (2 * i + 1)) % 2**64) for i in range(SHINGLE_WORDS)]


def _shingles(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and their bounds."""
    counts = np.diff(words.bounds)
    n = max(0, len(words.hashes) - SHINGLE_WORDS + 1)
    full = np.zeros(n, np.uint64)
    for i, factor in enumerate(WORD_FACTORS):
        full = full * np.uint64(31) + mix(words.hashes[i : i + n] ^ factor)
    text = np.repeat(np.arange(len(counts)), counts)
    inside = text[:n] == text[SHINGLE_WORDS - 1 :][:n]
    owner, hashes = text[:n][inside], mix(full[inside])
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for i in range(SHINGLE_WORDS - 1):
        has = counts[short] > i
        whole[has] = whole[has] * np.uint64(31) + mix(words.hashes[words.bounds[short[has]] + i] + np.uint64(i + 1))
    owner, hashes = np.concatenate([owner, short]), np.concatenate([hashes, mix(whole)])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    owner, hashes = owner[new], hashes[new]
    return hashes, np.searchsorted(owner, np.arange(len(counts) + 1))


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _lists(hashes: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))


def _rare_shingles(docs: DataFrame, counters: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, the set's fingerprint and the rarest shingles, by which linked documents meet."""
    ranks = docs.sparkSession.sparkContext.broadcast(counters)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, text_bounds in text_blocks(batch.column(1)):
                hashes, bounds = _shingles(find_words(data, text_bounds, lower=True))
                sizes = np.diff(bounds)
                owner = np.repeat(np.arange(len(sizes)), sizes)
                sums = [np.concatenate([[np.uint64(0)], np.cumsum(h, dtype=np.uint64)]) for h in (hashes, mix(hashes + np.uint64(1)))]
                prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                order = np.lexsort((hashes, ranks.value[_counter(hashes)], owner))
                kept = np.where(sizes > 0, sizes - -(-PERCENT * sizes // 100) + 1, 0)
                place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
                rare = hashes[order][place < np.repeat(kept, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(sizes)), pa.array(sizes), *map(pa.array, prints), _lists(rare, np.concatenate([[0], np.cumsum(kept)]))],
                    ["doc_id", "n_shingles", "print1", "print2", "rare"],
                )

    return docs.mapInArrow(describe, "doc_id long, n_shingles long, print1 long, print2 long, rare array<long>")


def _all_shingles(docs: DataFrame) -> DataFrame:
    """doc_id and its whole shingle set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, text_bounds in text_blocks(batch.column(1)):
                hashes, bounds = _shingles(find_words(data, text_bounds, lower=True))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(bounds) - 1), _lists(hashes, bounds)], ["doc_id", "shingles"])

    return docs.mapInArrow(describe, "doc_id long, shingles array<long>")


def _enough(shared: Column, size_a: Column, size_b: Column) -> Column:
    return 100 * shared >= PERCENT * (size_a + size_b - shared)


def _may_link(a: str, b: str) -> Column:
    """Whether two entries of a list can be the first common shingle of linked documents.

    Then all they share comes from there on, in the common order of shingles.
    """
    left = F.least(F.col(f"{a}.size") - F.col(f"{a}.place"), F.col(f"{b}.size") - F.col(f"{b}.place"))
    return _enough(left, F.col(f"{a}.size"), F.col(f"{b}.size"))


def _linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets overlap enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    sets = staged(_all_shingles(docs.join(id_list(wanted), "doc_id", "left_semi")), "shingle-sets")
    left, right = sets.toDF("a", "of_a"), sets.toDF("b", "of_b")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return staged(pairs.join(left, "a").join(right, "b").filter(_enough(shared, F.size("of_a"), F.size("of_b"))).select("a", "b"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id reachable by links, for every document.

    Letters A-Z match either case. A text of fewer words than a shingle is one shingle;
    a text without words, null included, has none and is linked with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def count(words: Words, total: np.ndarray) -> None:
        total[:, 0] += np.bincount(_counter(_shingles(words)[0]), minlength=len(total))

    counters = summed_over_words(docs, count, (1 << COUNTER_BITS, 1))[:, 0]
    sets = staged(_rare_shingles(docs, counters.astype(np.int64)), "rare-shingles")

    same_set = ["n_shingles", "print1", "print2"]
    classes = sets.filter("n_shingles > 0").groupBy(*same_set).agg(F.min("doc_id").alias("class_id"))
    classes = staged(classes, "shingle-classes")
    first = sets.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    entries = first.select("n_shingles", "doc_id", F.posexplode("rare").alias("place", "shingle"))
    entries = entries.select("shingle", F.struct("doc_id", F.col("n_shingles").alias("size"), "place").alias("entry"))
    shared = entries.groupBy("shingle").agg(F.min("entry").alias("head"), F.count("*").alias("n")).filter("n > 1").drop("n")
    entries = staged(entries.join(shared, "shingle"), "shared-shingles")

    # Every list links its documents to its first one. That connects most groups.
    heads = entries.filter((F.col("entry.doc_id") != F.col("head.doc_id")) & _may_link("entry", "head"))
    heads = staged(heads.select(F.col("head.doc_id").alias("a"), F.col("entry.doc_id").alias("b")).distinct(), "head-pairs")
    links = _linked(heads, docs)
    roots = connected_components(links)

    # What is still apart in a list is compared pair by pair, where a link is possible.
    placed = entries.select("shingle", "entry", F.col("entry.doc_id").alias("node")).join(roots, "node", "left")
    placed = staged(placed.select("shingle", "entry", F.coalesce("root", "node").alias("root")), "placed-shingles")
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    apart = placed.join(mixed.select("shingle"), "shingle", "left_semi")
    one, other = apart.toDF("shingle", "one", "root_a"), apart.toDF("shingle", "other", "root_b")
    possible = (F.col("one.doc_id") < F.col("other.doc_id")) & (F.col("root_a") != F.col("root_b")) & _may_link("one", "other")
    pairs = one.join(other, "shingle").filter(possible).select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b"))
    pairs = pairs.distinct().join(heads, ["a", "b"], "left_anti")
    links = links.unionByName(_linked(staged(pairs, "other-pairs"), docs))

    roots = connected_components(links).withColumnRenamed("node", "class_id")
    members = sets.select("doc_id", *same_set).join(classes, same_set, "left").join(roots, "class_id", "left")
    return members.select("doc_id", "n_shingles", F.coalesce("root", "class_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with only the smallest id of each group of near duplicates; one row of it where ids repeat."""

    def keep(docs: DataFrame) -> DataFrame:
        copies = near_duplicates(docs).filter("doc_id <> component_id").select("doc_id")
        return docs.join(id_list(copies), "doc_id", "left_anti").select(docs.columns)

    return judged_by_row(docs, keep)
