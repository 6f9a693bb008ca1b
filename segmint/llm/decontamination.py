"""Benchmark passages in training text, verbatim or reworded, by latent semantic retrieval.

Passages of all documents are TF-IDF vectors over hashed words. A randomised singular
value decomposition, sketched by every task over its own passages, gives a small
latent space in which all directions weigh the same. Document passages near a
benchmark passage there are candidates; short items are compared with passages of
about their own length, so that other words around them don't hide them. A candidate
counts when the item and the text around the passage share a long enough common
subsequence of words, and the item's end, where its answer stands, is present too. An
item that is nearly whole counts without its end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.row_ids import judged_by_row
from segmint.llm.staging import id_list, staged
from segmint.llm.text_arrays import Words, find_words, summed_over_words, text_blocks

FEATURE_BITS = 13
LATENT = 48
#: Words in a step, and steps in a passage. Successive passages begin one step apart.
STEP = 8
STEPS = 3
#: The steps of shorter items: up to so many words, steps of so many.
SHORT_ITEMS = {3: 1, 8: 2, 12: 3, 19: 5}
#: Words this much more frequent than one in e ** COMMON words carry no weight.
COMMON = 3.0
COSINE = 0.55
#: The same for passages of three words, in which an item may be a single one.
WORD_COSINE = 0.25
#: Share of the item's words in the common subsequence, and of its last words in the text.
COMMON_SHARE = 0.6
#: Words that must be common at least, or all of a shorter item; fewer meet by chance.
COMMON_WORDS = 4
#: Share in the common subsequence from which the last words may be missing.
WHOLE_SHARE = 0.75
ANSWER_WORDS = 8
ANSWER_SHARE = 0.5
#: Benchmark passages compared at a time, which bounds what is broadcast.
PASSAGES_AT_ONCE = 20_000
#: Candidates screened at a time, and 64-bit words of the sets they are screened with.
PAIRS_AT_ONCE = 65_536
SET_WORDS = 16
#: Where each hashed word stands in these sets. The last is for no word and has no bit.
PLACE_IN_SET = np.arange((1 << FEATURE_BITS) + 1) // 64 % SET_WORDS
BIT_IN_SET = np.uint64(1) << (np.arange((1 << FEATURE_BITS) + 1) % 64).astype(np.uint64)
BIT_IN_SET[-1] = 0


def _features(words: Words) -> np.ndarray:
    return (words.hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.int64)


def _step_of(n_words: int) -> int:
    """Words in a step of the passages that an item of `n_words` is compared with."""
    return next((step for longest, step in SHORT_ITEMS.items() if n_words <= longest), STEP)


def _steps(words: Words, step: int = STEP) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and first word of every step, and its `step` features in columns; one past the last feature stands for no word."""
    sizes = -(-np.diff(words.bounds) // step)
    text = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = words.bounds[:-1][text] + step * place
    found = np.append(_features(words), 1 << FEATURE_BITS)
    at = first + np.arange(step)[:, None]
    return text, first, found[np.where(at < words.bounds[1:][text], at, len(found) - 1)]


def _spread(steps: np.ndarray, text: np.ndarray, ahead: bool) -> np.ndarray:
    """Sum of each step's row and those of the next (or previous) steps of its passage, within its text."""
    total = steps.copy()
    for k in range(1, STEPS):
        same = (text[k:] == text[:-k])[:, None]
        if ahead:
            total[:-k] += steps[k:] * same
        else:
            total[k:] += steps[:-k] * same
    return total


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def _passages(text: np.ndarray, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Unit vector of the passage that begins with each step; `weights` has a row for each feature and one for no word."""
    steps = weights[features[0]]
    for column in features[1:]:
        steps += weights.take(column, axis=0)
    return _unit(_spread(steps, text, ahead=True))


def _with_no_word(weights: np.ndarray) -> np.ndarray:
    return np.vstack([weights, np.zeros(weights.shape[1])]).astype(np.float32)


def latent_weights(docs: DataFrame, seed: int = 7) -> np.ndarray:
    """A row for each hashed word: its weight times its place in the latent space of all passages. The last is for no word."""
    features = 1 << FEATURE_BITS

    def count(words: Words, total: np.ndarray) -> None:
        total[:, 0] += np.bincount(_features(words), minlength=features)

    counts = summed_over_words(docs, count, (features, 1))
    idf = np.maximum(np.log(max(1.0, counts.sum()) / np.maximum(counts, 1)) - COMMON, 0)
    random = np.random.default_rng(seed).standard_normal((features, LATENT))
    probe = _with_no_word(idf * random)

    def sketch(words: Words, total: np.ndarray) -> None:
        text, _, found = _steps(words)
        columns = np.ascontiguousarray(_spread(_passages(text, found, probe), text, ahead=False).T)
        for k in range(LATENT):
            total[:, k] += np.bincount(found.ravel(), weights=np.tile(columns[k], STEP), minlength=features + 1)[:-1]

    sketched = idf * summed_over_words(docs, sketch, (features, LATENT))
    basis, _ = np.linalg.qr(sketched)
    spread = basis.T @ sketched @ np.linalg.pinv(basis.T @ random)
    values, turn = np.linalg.eigh((spread + spread.T) / 2)
    # A small table has fewer directions than the space; the others hold nothing but rounding errors.
    real = values > max(values.max(), 1e-9) * 1e-4
    scale = np.where(real, 1 / np.sqrt(np.where(real, values, 1)), 0)
    return _with_no_word(idf * (basis @ turn) * scale)


def _near(own: np.ndarray, vectors: np.ndarray, cosine: float, rows: int = 512) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of the two arrays whose cosine reaches `cosine`; `rows` at a time stay in the processor's cache."""
    found, waiting = [], 0
    for i in range(0, len(own), rows):
        near = i * len(vectors) + np.flatnonzero(own[i : i + rows] @ vectors.T >= cosine)
        found.append(near)
        waiting += len(near)
        if waiting >= PAIRS_AT_ONCE or i + rows >= len(own):
            pairs = np.concatenate(found)
            for k in range(0, len(pairs), PAIRS_AT_ONCE):
                yield np.divmod(pairs[k : k + PAIRS_AT_ONCE], len(vectors))
            found, waiting = [], 0


def _word_bits(features: np.ndarray) -> np.ndarray:
    """The set of words in each column of `features` as SET_WORDS * 64 bits. Different words may share a bit."""
    bits = np.zeros((features.shape[1], SET_WORDS), np.uint64)
    flat, begin = bits.ravel(), np.arange(0, bits.size, SET_WORDS)
    for row in features:
        flat[begin + PLACE_IN_SET[row]] |= BIT_IN_SET[row]
    return bits


class _Runs:
    """The set of words in any run of steps: two overlapping runs of a power of two steps cover it."""

    def __init__(self, bits: np.ndarray):
        self.doubled = [bits]

    def words(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        power = np.frexp(high - low)[1] - 1
        found = np.empty((len(low), SET_WORDS), np.uint64)
        for k in range(power.max(initial=0) + 1):
            if k == len(self.doubled):
                half = self.doubled[-1]
                self.doubled.append(half[: -(1 << k - 1)] | half[1 << k - 1 :])
            here = np.flatnonzero(power == k)
            found[here] = self.doubled[k][low[here]] | self.doubled[k][high[here] - (1 << k)]
        return found


class _Items(NamedTuple):
    """Benchmark items by number: id, word hashes, number of words, and all words and the last words as bits."""

    ids: list[int]
    hashes: list[list[int]]
    sizes: np.ndarray
    whole: np.ndarray
    answer: np.ndarray

    def possible(self, item: np.ndarray, around: np.ndarray) -> np.ndarray:
        """Whether a text with the words `around` can hold enough of each item; never false for one that does."""

        def present(bits: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return sizes - np.bitwise_count(bits[item] & ~around).sum(axis=1, dtype=np.int64)

        sizes = self.sizes[item]
        return is_found(sizes, present(self.whole, sizes), present(self.answer, np.minimum(sizes, ANSWER_WORDS)))


class _Search(NamedTuple):
    """Items with steps of one length, their passages' vectors, and the number of each passage's item."""

    step: int
    items: _Items
    of_item: np.ndarray
    vectors: np.ndarray


def is_found(size: np.ndarray, common: np.ndarray, answer: np.ndarray) -> np.ndarray:
    """Whether `common` words in order and `answer` of its last words are enough of an item of `size` words."""
    enough = common >= np.maximum(COMMON_SHARE * size, np.minimum(size, COMMON_WORDS))
    return enough & ((answer >= ANSWER_SHARE * np.minimum(size, ANSWER_WORDS)) | (common >= WHOLE_SHARE * size))


def common_subsequence(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    unmatched = full
    for word in text:
        matched = unmatched & places.get(word, 0)
        unmatched = ((unmatched + matched) | (unmatched - matched)) & full
    return len(item) - unmatched.bit_count()


def _searches(benchmark: DataFrame, weights: np.ndarray) -> Iterator[list[_Search]]:
    """What to look for, in portions of about PASSAGES_AT_ONCE passages; only one portion is in memory."""
    portion: dict[int, list[tuple[int, Words, np.ndarray]]] = {}
    passages = 0

    def ready() -> list[_Search]:
        searches = []
        for step, rows in portion.items():
            features = [_features(words) for _, words, _ in rows]
            bits = [np.array([_word_bits(f[-last:, None])[0] for f in features]) for last in (0, ANSWER_WORDS)]
            items = _Items([i for i, _, _ in rows], [words.hashes.tolist() for _, words, _ in rows], np.array([len(f) for f in features]), *bits)
            of_item = np.repeat(np.arange(len(rows)), [len(own) for _, _, own in rows])
            searches.append(_Search(step, items, of_item, np.concatenate([own for _, _, own in rows])))
        return searches

    for row in benchmark.select("item_id", "text").toLocalIterator():
        data = np.frombuffer((row.text or "").encode(), np.uint8)
        words = find_words(data, np.array([0, len(data)]), lower=True)
        if row.item_id is None or not len(words.starts):
            continue
        step = _step_of(len(words.starts))
        text, first, found = _steps(words, step)
        own = _passages(text, found, weights)[: max(1, len(first) - STEPS + 1)]
        portion.setdefault(step, []).append((row.item_id, words, own))
        passages += len(own)
        if passages >= PASSAGES_AT_ONCE:
            yield ready()
            portion, passages = {}, 0
    if portion:
        yield ready()


def _matches(words: Words, search: _Search, weights: np.ndarray) -> Iterator[tuple[int, int, float]]:
    """(number of the text, item id, share of the item found) of the items in a block of texts; some repeatedly."""
    step, items, of_item, vectors = search
    text, first, found = _steps(words, step)
    runs, steps = _Runs(_word_bits(found)), np.searchsorted(text, np.arange(len(words.bounds)))
    for passages, near in _near(_passages(text, found, weights), vectors, COSINE if step > 1 else WORD_COSINE):
        numbers = of_item[near]
        reach = -(-items.sizes[numbers] // step)
        low = np.maximum(steps[text[passages]], passages - reach)
        high = np.minimum(steps[text[passages] + 1], passages + STEPS + reach)
        possible = items.possible(numbers, runs.words(low, high))
        for passage, number in zip(passages[possible], numbers[possible]):
            item = items.hashes[number]
            begin, end = words.bounds[text[passage]], words.bounds[text[passage] + 1]
            around = words.hashes[max(begin, first[passage] - len(item)) : min(end, first[passage] + step * STEPS + len(item))].tolist()
            present = set(around)
            common = common_subsequence(item, around)
            if is_found(len(item), common, sum(w in present for w in item[-ANSWER_WORDS:])):
                yield int(text[passage]), items.ids[number], common / len(item)


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, overlap) of each benchmark item in a document; overlap is the item's share found.

    Every passage of every document is compared with every benchmark passage. Texts and
    items without words match nothing, nor do items of nothing but very common words.
    Letters A-Z match either case.
    """
    docs = docs.select("doc_id", "text")
    weights = latent_weights(docs)
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def found_of(searches: list[_Search]) -> DataFrame:
        wanted = docs.sparkSession.sparkContext.broadcast(searches)

        def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], float] = {}
                for start, data, bounds in text_blocks(batch.column(1)):
                    words = find_words(data, bounds, lower=True)
                    for search in wanted.value:
                        for text, item_id, share in _matches(words, search, shared.value):
                            best[start + text, item_id] = max(share, best.get((start + text, item_id), 0))
                rows = pa.array([i for i, _ in best], pa.int64())
                columns = [batch.column(0).take(rows), pa.array([j for _, j in best], pa.int64()), pa.array(best.values(), pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "overlap"])

        return docs.mapInArrow(compare, "doc_id long, item_id long, overlap double")

    found = docs.select("doc_id", F.lit(None).cast("long").alias("item_id"), F.lit(None).cast("double").alias("overlap")).limit(0)
    for searches in _searches(benchmark, weights):
        found = found.unionByName(found_of(searches))
    return staged(found, "contamination").groupBy("doc_id", "item_id").agg(F.max("overlap").alias("overlap"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """`docs` without the documents that hold a benchmark item. Rows that share an id are judged one by one."""

    def keep(docs: DataFrame) -> DataFrame:
        return docs.join(id_list(find_contamination(docs, benchmark).select("doc_id")), "doc_id", "left_anti").select(docs.columns)

    return judged_by_row(docs, keep)
