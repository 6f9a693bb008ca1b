"""Collocations: phrases whose words occur together far more often than apart.

Phrases are counted in stripes: a prefix keys a counter of the words that follow it.
One structure gives all that is needed. A stripe's element without a next word is the
prefix's own total, the others are its extensions, and the largest of them tells
whether the prefix only ever occurs inside a longer phrase. The stripe of the empty
prefix counts single words, its total being the number of all words.

A frequent phrase consists of frequent pairs and triples of neighbours. These are found
first, by counting hashes, and kept as a bit table of fixed size. Only phrases made of them
get into the stripes. The table may let others through, never hold one back.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.staging import staged
from segmint.llm.text_arrays import SPACE, find_words, mix, text_blocks

MIN_COUNT = 100
MAX_WORDS = 5
BEST = 2000
#: Language of texts without one.
UNKNOWN = "und"

#: Bytes that separate words, and those of them that phrases don't reach over.
STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?\n\v\f\r"]] = True
GAPS = SPACE | STOPS

#: The table of frequent hashes has 2 ** TABLE_BITS bits, written in pieces of 2 ** PIECE_BITS.
TABLE_BITS = 26
PIECE_BITS = 20
#: Hashes, and phrases, a task holds before it passes their counts on, so many rows at a time.
HELD_HASHES = 1_000_000
HELD_PHRASES = 400_000
ROWS_AT_A_TIME = 50_000
#: Texts that are split by language together.
TEXTS_AT_A_TIME = 1000


class Neighbours(NamedTuple):
    """The words of a block of texts in one language: hashes, and whether the next word belongs to the same piece."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    words: np.ndarray
    joined: np.ndarray

    def longer(self, phrases: np.ndarray, n_words: int) -> np.ndarray:
        """Hashes of phrases of `n_words` words from those of one word less."""
        return mix(phrases[:-1] * np.uint64(3) + self.words[n_words - 1 :])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Neighbours]]:
    """(language, words) of the texts in batches of (lang, text), a block at a time."""
    for batch in (whole.slice(i, TEXTS_AT_A_TIME) for whole in batches for i in range(0, len(whole), TEXTS_AT_A_TIME)):
        langs = batch.column(0).fill_null(UNKNOWN).dictionary_encode()
        codes = langs.indices.to_numpy(zero_copy_only=False)
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            salt = np.uint64(hash_of(lang))
            for _, data, bounds in text_blocks(batch.column(1).filter(pa.array(codes == code))):
                found = find_words(data, bounds, lower=True, gaps=GAPS)
                if len(found.starts):
                    piece = np.cumsum(STOPS[data])[found.starts]
                    text = np.searchsorted(bounds, found.starts, "right")
                    yield lang, Neighbours(found.data, found.starts, found.ends, mix(found.hashes ^ salt), (piece[1:] == piece[:-1]) & (text[1:] == text[:-1]))


def hash_of(lang: str) -> int:
    return int.from_bytes(lang.encode()[:8].ljust(8, b"\0"), "little") ^ len(lang)


def frequent_hashes(texts: DataFrame, min_count: int) -> np.ndarray:
    """Bit table of the hashes of all pairs and triples of neighbours that occur `min_count` times.

    Its size is fixed; the driver never sees the hashes.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            hashes, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            for i in range(0, len(n), ROWS_AT_A_TIME):
                rows = slice(i, i + ROWS_AT_A_TIME)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[rows].view(np.int64)), pa.array(n[rows])], ["hash", "n"])

        for _, found in neighbours(batches):
            pairs = found.longer(found.words, 2)
            held += [pairs[found.joined], found.longer(pairs, 3)[found.joined[:-1] & found.joined[1:]]]
            size += len(held[-1]) + len(held[-2])
            if size > HELD_HASHES:
                yield from passed_on()
                size = 0
        if size:
            yield from passed_on()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces: dict[int, np.ndarray] = {}
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            for piece in np.unique(bits >> PIECE_BITS):
                table = pieces.setdefault(int(piece), np.zeros(1 << PIECE_BITS, bool))
                table[bits[bits >> PIECE_BITS == piece] & ((1 << PIECE_BITS) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(pieces.keys(), pa.int32()), pa.array([np.packbits(t).tobytes() for t in pieces.values()], pa.binary())], ["piece", "bits"])

    # Tasks have added up most repeats, so rows are shuffled as they are instead of being gathered in a hash table first.
    counted = texts.mapInArrow(count, "hash long, n long").repartition("hash").groupBy("hash").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)
    bit = F.shiftrightunsigned("hash", 64 - TABLE_BITS).alias("bit")
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    size = 1 << (PIECE_BITS - 3)
    for row in counted.select(bit).repartition(F.shiftright("bit", PIECE_BITS)).mapInArrow(pack, "piece int, bits binary").toLocalIterator():
        table[row.piece * size : (row.piece + 1) * size] |= np.frombuffer(row.bits, np.uint8)
    return table


def count_phrases(docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, lang: str = "lang", text: str = "text") -> DataFrame:
    """(lang, prefix, next, n): stripes of all phrases of up to `max_words` words that occur `min_count` times.

    `prefix` holds the words before the last, joined by spaces. The row of the empty
    prefix without a next word counts all words of the language.
    """
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    table = docs.sparkSession.sparkContext.broadcast(frequent_hashes(texts, min_count))

    def stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = table.value
        held: dict[str, int] = {}

        def frequent(hashes: np.ndarray) -> np.ndarray:
            at = hashes >> np.uint64(64 - TABLE_BITS)
            return (bits[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8))) & 1 > 0

        def passed_on() -> Iterator[pa.RecordBatch]:
            while held:
                rows = [held.popitem() for _ in range(min(len(held), ROWS_AT_A_TIME))]
                yield pa.RecordBatch.from_arrays([pa.array([key for key, _ in rows]), pa.array([n for _, n in rows])], ["key", "n"])

        for lang, found in neighbours(batches):
            everything = f"\t{lang}"
            held[everything] = held.get(everything, 0) + len(found.words)
            phrases, inside = found.words, np.ones(len(found.words), bool)
            for n_words in range(1, max_words + 1):
                # Position i stands for the phrase of n_words words from word i on.
                if n_words > 1:
                    phrases = found.longer(phrases, n_words)
                if n_words == 2:
                    inside = found.joined & frequent(phrases)
                elif n_words == 3:
                    inside = triples = inside[:-1] & inside[1:] & frequent(phrases)
                elif n_words > 3:
                    inside = inside[:-1] & triples[n_words - 3 :]
                at = np.flatnonzero(inside)
                if not len(at):
                    break
                _, first, n = np.unique(phrases[at], return_index=True, return_counts=True)
                for i, count in zip(at[first].tolist(), n.tolist()):
                    words = b" ".join([found.data[found.starts[j] : found.ends[j]].tobytes() for j in range(i, i + n_words)])
                    key = f"{words.decode()}\t{lang}"
                    held[key] = held.get(key, 0) + count
            if len(held) > HELD_PHRASES:
                yield from passed_on()
        yield from passed_on()

    # No word has a tab, so the phrase ends at the first one.
    counted = texts.mapInArrow(stripes, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    counted = counted.select(F.substring_index("key", "\t", 1).alias("phrase"), F.expr("substring(key, locate('\t', key) + 1)").alias("lang"), "n")
    last = F.substring_index("phrase", " ", -1)
    before = F.expr("left(phrase, length(phrase) - length(substring_index(phrase, ' ', -1)) - 1)")
    return counted.filter((F.col("n") >= min_count) | (F.col("phrase") == "")).select("lang", before.alias("prefix"), F.nullif(last, F.lit("")).alias("next"), "n")


def _joined(prefix: Column, following: Column) -> Column:
    return F.when(prefix == "", following).otherwise(F.concat(prefix, F.lit(" "), following))


def mine_collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, max_words: int = MAX_WORDS, best: int = BEST, lang: str = "lang", text: str = "text"
) -> DataFrame:
    """The `best` phrases of each language, ranked by how much more often their parts meet than by chance.

    A phrase of 2 to `max_words` words that occurs at least `min_count` times (`a`) is
    cut in two where floor(1000 * a * n / (l * r)) is lowest, `l` and `r` being the
    counts of its parts and `n` that of all words; that is its `score`. Phrases that
    only occur inside a longer one are left out. Ties go to the more frequent phrase,
    then by bytes.

    Texts without a language count as `und`; null texts are empty; repeated rows and ids
    count as often as they occur. Other columns are ignored. An empty table gives no rows.
    """
    counted = staged(count_phrases(docs, min_count, max_words, lang, text), "stripes")
    totals = counted.filter("next IS NULL").select("lang", F.col("n").alias("n_words"))
    phrases = counted.filter("next IS NOT NULL").select("lang", "prefix", _joined(F.col("prefix"), F.col("next")).alias("phrase"), F.col("n").alias("a"))
    words = F.split("phrase", " ")

    # A phrase's longer ones extend it to the right, in its own stripe, or to the left.
    longer = phrases.filter("prefix <> ''")
    extended = longer.select("lang", F.col("prefix").alias("phrase"), "a").unionByName(
        longer.select("lang", F.expr("substring(phrase, locate(' ', phrase) + 1)").alias("phrase"), "a")
    )
    largest = extended.groupBy("lang", "phrase").agg(F.max("a").alias("longest_n"))
    kept = longer.drop("prefix").join(largest, ["lang", "phrase"], "left").filter("longest_n IS NULL OR longest_n < a").drop("longest_n")

    cuts = kept.select("*", F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k")).select(
        "*", F.array_join(F.slice(words, 1, F.col("k")), " ").alias("first"), F.array_join(F.slice(words, F.col("k") + 1, max_words), " ").alias("rest")
    )
    part = phrases.select("lang", F.col("phrase").alias("part"), F.col("a").alias("part_n"))
    cuts = cuts.join(part.toDF("lang", "first", "l"), ["lang", "first"]).join(part.toDF("lang", "rest", "r"), ["lang", "rest"])
    cuts = cuts.join(F.broadcast(totals), "lang")
    # Decimals keep products that pass 64 bits exact.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n_words AS DECIMAL(19, 0))) div (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))")
    scored = cuts.groupBy("lang", "phrase", "a", "n_words").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    ranked = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")))
    return ranked.filter(F.col("rank") <= best).select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", F.col("n_words").alias("n"), "cut.score"
    )
