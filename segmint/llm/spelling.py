"""Spelling variants: words that differ from a far more frequent word by one code point.

Two words one edit apart share at least one of any two disjoint bigrams. Each word
therefore names two disjoint bigrams, its pivots, as rare as possible, and is only
compared with words that have one of them among their own rarest bigrams, at a place
one edit can explain. An edit lies on one side of a shared bigram, so the other side,
and one half of the remaining text, must be equal too; these equal parts belong to the
join key. Every pair found is verified.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.staging import staged

#: Letters a word consists of, after A-Z are lower-cased.
LETTERS = "a-zÀ-ÿ"
MIN_LENGTH = 6
MIN_COUNT = 5
#: A form is at least this many times as frequent as its variant.
DOMINANCE = 5
#: Different words a task counts before it passes them on.
COUNTED_WORDS = 500_000

Gram = tuple[int, str, int]


def count_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """(word, n) over all texts, for words of at least `min_length` code points."""
    words = re.compile(f"[{LETTERS}]{{{min_length},}}")

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def passed_on() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Of bytes, lower() changes A-Z only.
                counts.update(words.findall((text.as_py() or "").encode().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield passed_on()
                    counts.clear()
        yield passed_on()

    return docs.select("text").mapInArrow(per_task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def bigrams(word: str) -> list[str]:
    return [word[i : i + 2] for i in range(len(word) - 1)]


def prefix_of(word: str, frequency: dict[str, int]) -> list[Gram]:
    """The rarest bigrams of a word as (frequency, bigram, place), three of them and those tied with the third.

    Three bigrams always hold two disjoint ones.
    """
    ranked = sorted((frequency[gram], gram, place) for place, gram in enumerate(bigrams(word)))
    return [gram for gram in ranked if gram[:2] <= ranked[2][:2]]


def pivots_of(prefix: list[Gram]) -> tuple[Gram, Gram]:
    """The two disjoint bigrams of the prefix with the smallest total frequency, in order of place.

    Going through the places in order, the best partner for a bigram is the rarest one
    that ended before it began.
    """
    in_order = sorted(prefix, key=lambda gram: gram[2])
    best, rarest, ended = None, None, 0
    for gram in in_order:
        while in_order[ended][2] + 2 <= gram[2]:
            rarest = min(rarest or in_order[ended], in_order[ended])
            ended += 1
        if rarest and (best is None or rarest[0] + gram[0] < best[0][0] + best[1][0]):
            best = (rarest, gram)
    return best


def signatures(word: str, place: int, edit_after: bool) -> Iterator[str]:
    """What a word must share with one that has the same bigram, for each place of the edit and length of the other.

    `edit_after` tells on which side of the bigram at `place` the edit lies. The text up
    to the bigram's far end is equal then, and so is one half of the remaining text.
    """
    same, rest = (word[: place + 2], word[place + 2 :]) if edit_after else (word[place:], word[:place])
    for length in (len(word) - 1, len(word), len(word) + 1):
        shorter = min(len(word), length) - len(same)
        if shorter >= 0:
            half = shorter // 2
            lengths = f"{edit_after:d}{min(len(word), length)}{len(word) == length:d}"
            yield f"{lengths}<{same}<{rest[:half]}"
            yield f"{lengths}>{same}>{rest[len(rest) - (shorter - half) :]}"


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, n, other_n) of all ordered pairs of `words` (word, n) that are one edit apart.

    Edits insert, delete or replace one code point.
    """
    letter_pairs = words.select(F.explode(F.array_distinct(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2))))).alias("gram"))
    # At most one row for each pair of the 90 letters.
    frequency = {row.gram: row["count"] for row in letter_pairs.groupBy("gram").count().collect()}

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                rows = batch.slice(first, 2000)
                out = []
                for i, word in enumerate(rows.column(0).to_pylist()):
                    prefix = prefix_of(word, frequency)
                    left, right = pivots_of(prefix)
                    # The edit can't touch both pivots: it lies after the left one or before the right one.
                    out += [(i, key, True) for key in (*signatures(word, left[2], True), *signatures(word, right[2], False))]
                    out += [(i, key, False) for _, _, place in prefix for side in (True, False) for key in signatures(word, place, side)]
                index, key, is_pivot = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0).take(pa.array(index)), rows.column(1).take(pa.array(index)), pa.array(key), pa.array(is_pivot)], ["word", "n", "key", "is_pivot"]
                )

    keyed = words.select("word", "n").mapInArrow(keys, "word string, n long, key string, is_pivot boolean").select("word", "n", "is_pivot", F.xxhash64("key").alias("key"))
    keyed = staged(keyed, "word-signatures")
    pivots = keyed.filter("is_pivot").drop("is_pivot")
    others = keyed.filter("NOT is_pivot").select(F.col("word").alias("other"), F.col("n").alias("other_n"), "key")
    found = pivots.join(others, "key").filter("word <> other AND levenshtein(word, other, 1) = 1").drop("key")
    turned = found.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return found.select("word", "n", "other", "other_n").unionByName(turned).distinct()


def group_variants(docs: DataFrame, min_count: int = MIN_COUNT, dominance: int = DOMINANCE) -> DataFrame:
    """Words of the texts, each with the frequent word it is a variant of.

    One row for each word of at least six letters and `min_count` occurrences: `form`
    is the most frequent of its near words (of equals the first in code-point order) if
    that one is at least `dominance` times as frequent, otherwise null, and `root` is
    the last word reached by following forms. `n_near` counts the near words. Null
    texts hold no words; repeated rows count as often as they occur; an empty table
    gives no rows. Columns other than `text` are ignored.
    """
    words = staged(count_words(docs).filter(F.col("n") >= min_count), "words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), F.col("other").alias("word"))).alias("best"))
    dominated = -F.col("best.n") >= dominance * F.col("n")
    grouped = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(dominated, F.col("best.word")).alias("form"),
        F.when(dominated, -F.col("best.n")).alias("form_n"),
    )
    grouped = staged(grouped, "forms")
    # Each form is several times as frequent as its variant, so chains are short; every pass doubles the steps taken.
    steps = grouped.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = staged(steps.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return grouped.join(steps.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
