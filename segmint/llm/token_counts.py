"""Token counts of whole texts without moving a word between machines.

White space never becomes part of a token, so the words between it can be counted
one by one. Most words of a corpus are a few frequent ones: their token counts are
broadcast as a compact hash table. The others are encoded once per task and
remembered.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from segmint.llm.text_arrays import find_words, per_text_sums, text_blocks

#: Words in the broadcast table, and words each task names as frequent.
FREQUENT_WORDS = 65_536
NAMED_PER_TASK = 16_384
#: Words a task remembers before it forgets them.
REMEMBERED_WORDS = 1_000_000


def _load(tokenizer_json: bytes):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _lengths(tokenizer, words: list[bytes]) -> np.ndarray:
    encoded = tokenizer.encode_batch_fast([w.decode("utf-8") for w in words], add_special_tokens=False)
    return np.fromiter(map(len, encoded), np.int64, len(words))


def frequent_words(docs: DataFrame, text: str = "text", size: int = FREQUENT_WORDS) -> list[bytes]:
    """About the `size` most frequent words of all texts.

    Each task counts its words and names its most frequent ones; these short lists
    are merged in two steps. The choice only affects speed, never a count.
    """
    schema = "words array<binary>, counts array<long>"

    def top(counts: Counter, n: int) -> pa.RecordBatch:
        best = counts.most_common(n)
        return pa.RecordBatch.from_arrays(
            [pa.array([[w for w, _ in best]], pa.list_(pa.binary())), pa.array([[c for _, c in best]], pa.list_(pa.int64()))], ["words", "counts"]
        )

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for _, data, bounds in text_blocks(batch.column(0)):
                words = find_words(data, bounds)
                _, where, times = np.unique(words.hashes, return_index=True, return_counts=True)
                for i, n in zip(where[times > 1].tolist(), times[times > 1].tolist()):
                    counts[words.text(i)] += n
                if len(counts) > 20 * NAMED_PER_TASK:
                    counts = Counter(dict(counts.most_common(10 * NAMED_PER_TASK)))
        yield top(counts, NAMED_PER_TASK)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for words, times in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for w, n in zip(words, times):
                    counts[w] += n
                counts = Counter(dict(counts.most_common(2 * size)))
        yield top(counts, size)

    counts: Counter = Counter()
    for row in docs.select(text).mapInArrow(name, schema).repartition(8).mapInArrow(merge, schema).toLocalIterator():
        counts.update(dict(zip(map(bytes, row.words), row.counts)))
    return [w for w, _ in counts.most_common(size)]


def count_tokens(docs: DataFrame, tokenizer_json: bytes, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, n_bytes and n_tokens of every text, as the tokenizer of `tokenizer_json` gives them.

    For tokenizers that drop white space. Null and empty text have no tokens.
    """
    named = frequent_words(docs, text)
    tokenizer = _load(tokenizer_json)
    data = np.frombuffer(b" ".join(named), np.uint8)
    hashes = find_words(data, np.array([0, len(data)])).hashes
    order = np.argsort(hashes)
    lengths = _lengths(tokenizer, named)[order] if named else np.zeros(0, np.int64)
    table = docs.sparkSession.sparkContext.broadcast((hashes[order], lengths))

    def lookup(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values of the wanted keys in the sorted `keys`, and which were found."""
        if not len(keys):
            return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return values[at].astype(np.int64), keys[at] == wanted

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, (frequent, frequent_lengths) = _load(tokenizer_json), table.value
        known, known_lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for batch in batches:
            n_bytes, n_tokens = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for _, data, bounds in text_blocks(batch.column(1)):
                words = find_words(data, bounds)
                lengths, found = lookup(frequent, frequent_lengths, words.hashes)
                missed = np.flatnonzero(~found)
                rare, where, back = np.unique(words.hashes[missed], return_index=True, return_inverse=True)
                rare_lengths, found = lookup(known, known_lengths, rare)
                if not found.all():
                    rare_lengths[~found] = _lengths(tokenizer, [words.text(i) for i in missed[where[~found]]])
                    if len(known) > REMEMBERED_WORDS:
                        known, known_lengths = known[:0], known_lengths[:0]
                    known = np.concatenate([known, rare[~found]])
                    order = np.argsort(known)
                    known, known_lengths = known[order], np.concatenate([known_lengths, rare_lengths[~found]])[order]
                lengths[missed] = rare_lengths[back]
                n_bytes.append(np.diff(bounds))
                n_tokens.append(per_text_sums(lengths, words.bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(n_bytes)), pa.array(np.concatenate(n_tokens))], ["doc_id", "n_bytes", "n_tokens"]
            )

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(doc_id, text).mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
