"""Long strings that repeat across documents, removed from all but the first document.

Sorting every suffix of a corpus is avoided by sorting a sample and inducing the rest.
The sample is chosen by content: of the positions in every LENGTH-byte string, the one
whose next bytes hash lowest. Equal strings choose the same position, so two documents
share a string only if they share a sampled position with its surroundings. Where the
surroundings are equal, everything around it repeats. Where only the sampled bytes are
equal, the strings around them are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.row_ids import GIVEN_ID, renumbered
from segmint.llm.staging import staged
from segmint.llm.text_arrays import mix, powers, text_blocks

#: Bytes that must repeat, and bytes hashed at each position to choose the sample.
LENGTH = 50
SEED = 20
#: Text bytes for each part of the sorted sample.
BYTES_PER_PART = 32 << 20
#: A seed with more keys than this in one block is frequent.
KEYS_IN_BLOCK = 8


class _Sample:
    """Sampled positions of a block of texts: all LENGTH-byte strings from `low` to `high` chose `at`."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        n = len(data)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(n)[:n], out=self.sums[1:])
        sizes = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
        starts = np.arange(sizes.sum()) + np.repeat(bounds[:-1] - np.cumsum(sizes) + sizes, sizes)
        lowest = self.hashes(np.arange(max(0, n - SEED + 1)), SEED) >> np.uint64(32) << np.uint64(32)
        lowest |= np.arange(len(lowest), dtype=np.uint64)
        width, wanted = 1, LENGTH - SEED + 1
        while width < wanted and len(lowest):
            step = min(width, wanted - width)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            width += step
        chosen = (lowest[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64) if len(starts) else starts
        text = np.repeat(np.arange(len(sizes)), sizes)
        new = np.flatnonzero(np.diff(chosen, prepend=-1)) if len(chosen) else starts
        last = np.append(new[1:], len(chosen)) - 1 if len(new) else new
        self.at, self.low, self.high, self.text = chosen[new], starts[new], starts[last], text[new]

    def hashes(self, start: np.ndarray, length) -> np.ndarray:
        return mix((self.sums[start + length] - self.sums[start]) * powers(len(self.sums), inverse=True)[start])

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of the sampled bytes alone and with all strings that chose them."""
        around = self.hashes(self.low, self.high + LENGTH - self.low)
        return self.hashes(self.at, SEED), mix(around + (self.at - self.low).astype(np.uint64))


ENTRY = "part int, ids array<long>, doc binary, place binary, seed binary, key binary, known_doc binary, known_place binary, mixed_doc binary, mixed_place binary"
#: The entries as they are shuffled.
PACKED = ENTRY.replace("array<long>", "binary")
FLAG = "doc_id long, place int, repeats boolean"


def _mixed_seeds(seed: np.ndarray, key: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which positions `among` a block's have a frequent seed, and which have to be sent.

    Of a frequent seed, one position with the lowest and one with the highest key are sent.
    """
    at = np.flatnonzero(among)
    at = at[np.lexsort((key[at], seed[at]))]
    first = np.flatnonzero(np.diff(seed[at], prepend=~seed[at][:1]) != 0)
    last = np.append(first[1:], len(at))[: len(first)] - 1
    new_key = np.diff(key[at], prepend=0) != 0
    new_key[first] = True
    frequent = np.diff(np.append(0, np.cumsum(new_key)[last])) > KEYS_IN_BLOCK
    mixed, sent = np.zeros(len(seed), bool), among.copy()
    mixed[at] = np.repeat(frequent, last - first + 1)
    sent[mixed] = False
    sent[at[first[frequent]]] = sent[at[last[frequent]]] = True
    return mixed, sent


def _entries(ids: pa.Array, doc: np.ndarray, place: np.ndarray, seed: np.ndarray, key: np.ndarray, parts: int) -> Iterator[pa.RecordBatch]:
    """Packed rows, one for each part of the key space, of a block's positions.

    A row lists only the ids of its own positions, so rows don't grow with the number
    of parts. Only the smallest document of each key in the block has to be compared with other
    blocks; the others are known to repeat it. That a frequent seed has several keys is
    known of all its positions too, and two with different keys tell the other blocks. So
    it sends two positions a block, not one for each document.
    """
    number = ids.to_numpy()[doc]
    order = np.lexsort((number, key))
    new = np.diff(key[order], prepend=~key[order][:1]) != 0
    least = number[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    known = np.zeros(len(doc), bool)
    known[order] = number[order] > least
    mixed, sent = _mixed_seeds(seed, key, ~known)
    part = (seed % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    rows = []
    for here in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
        used, local = np.unique(doc[here], return_inverse=True)
        local, places = local.astype(np.uint32), place[here].astype(np.uint32)
        rows.append((part[here[0]], ids.take(pa.array(used)).to_numpy(), *(a[sent[here]].tobytes() for a in (local, places, seed[here], key[here])),
                     *(a[settled[here]].tobytes() for settled in (known, mixed) for a in (local, places))))
    if rows:
        columns = list(zip(*rows))
        arrays = [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays([*arrays, *(pa.array(c, pa.binary()) for c in columns[2:])], [f.split()[0] for f in ENTRY.split(", ")])


def _packed(values: np.ndarray, steps: bool = False) -> bytes:
    """Integers with their first bytes together, then their second ones and so on.

    The upper bytes of small numbers are all zero, so they take no room once compressed.
    Numbers that mostly rise in small `steps` are kept as these.
    """
    if steps:
        values = np.diff(values, prepend=values.dtype.type(0))
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(data: pa.Scalar, kind: type, steps: bool = False) -> np.ndarray:
    by_place = np.frombuffer(data.as_buffer(), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    values = np.ascontiguousarray(by_place.T).view(kind).ravel()
    return np.cumsum(values, dtype=kind) if steps else values


def _packed_entries(entries: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of `_entries` in less room.

    Half the bits of a seed are enough, as it only says which keys to compare. It is left
    out where it is the key.
    """
    for batch in entries:
        rows = []
        for row in range(batch.num_rows):
            doc, place, seed, key, *settled = (np.frombuffer(batch.column(i)[row].as_buffer(), kind) for i, kind in enumerate([np.uint32, np.uint32, np.uint64, np.uint64, *[np.uint32] * 4], 2))
            seeds = b"" if np.array_equal(seed, key) else _packed((seed >> np.uint64(32)).astype(np.uint32))
            rows.append((_packed(batch.column(1)[row].values.to_numpy(), steps=True), _packed(doc, steps=True), _packed(place), seeds, _packed(key), *(_packed(a, steps=i % 2 == 0) for i, a in enumerate(settled))))
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.binary()) for c in zip(*rows))], batch.schema.names)


def _compare(entries: DataFrame, parts: int) -> DataFrame:
    """Positions whose key a smaller document has (`repeats`), or whose seed has other keys too (not `repeats`)."""

    def flags(number: np.ndarray, place: np.ndarray, repeats: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(number), pa.array(place.astype(np.int32)), pa.array(repeats)], ["doc_id", "place", "repeats"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = []
        for batch in batches:
            for row in range(batch.num_rows):
                ids, doc, known_doc, mixed_doc = (_unpacked(batch.column(i)[row], kind, steps=True) for i, kind in ((1, np.int64), (2, np.uint32), (6, np.uint32), (8, np.uint32)))
                place, seed, key, known_place, mixed_place = (_unpacked(batch.column(i)[row], kind) for i, kind in ((3, np.uint32), (4, np.uint32), (5, np.uint64), (7, np.uint32), (9, np.uint32)))
                gathered.append((ids[doc], place, seed if len(seed) else key, key))
                if len(known_doc):
                    yield flags(ids[known_doc], known_place, np.ones(len(known_doc), bool))
                if len(mixed_doc):
                    yield flags(ids[mixed_doc], mixed_place, np.zeros(len(mixed_doc), bool))
        if gathered:
            number, place, seed, key = map(np.concatenate, zip(*gathered))
            del gathered
            order = np.lexsort((number, key, seed))
            number, place, seed, key = number[order], place[order], seed[order], key[order]
            new_seed = np.diff(seed, prepend=~seed[:1]) != 0
            new_key = new_seed | (np.diff(key, prepend=~key[:1]) != 0)
            repeats = number > number[np.flatnonzero(new_key)][np.cumsum(new_key) - 1]
            group = np.cumsum(new_seed) - 1
            several = np.bincount(group, weights=new_key)[group] > 1
            wanted = repeats | several
            yield flags(number[wanted], place[wanted], repeats[wanted])

    return entries.repartition(parts, "part").mapInArrow(compare, FLAG)


def _with_flags(docs: DataFrame, **flags: DataFrame) -> DataFrame:
    """`docs` with an array of places from each table of flags."""
    for name, table in flags.items():
        docs = docs.join(table.groupBy("doc_id").agg(F.collect_list("place").alias(name)), "doc_id", "left")
    return docs


def _marked(lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Positions in a block from each text's own list of places in it."""
    sizes = np.array([len(x) if x.is_valid else 0 for x in lists])
    return lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64) + np.repeat(bounds[:-1], sizes)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, removed spans and the remaining bytes of every text.

    A byte goes if a LENGTH-byte string over it also starts in a document with a
    smaller id. Strings are judged on the input; repeats inside one document stay.
    Null text is empty, and texts under LENGTH bytes stay whole. Where ids repeat or are
    missing, every row is a document of its own; one with a missing id comes after all
    others, and rows with the same id follow each other in any order.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = renumbered(docs)
    if rows is not None:
        cut = remove_repeats(rows)
        return cut.join(rows.drop("text"), "doc_id").select(F.col(GIVEN_ID).alias("doc_id"), *cut.columns[1:])
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // BYTES_PER_PART + 1)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                found = _Sample(data, bounds)
                yield from _packed_entries(_entries(batch.column(0).slice(first, len(bounds) - 1), found.text, found.at - bounds[found.text], *found.keys(), parts))

    flags = staged(_compare(docs.mapInArrow(sample, PACKED), parts), "sample-flags")

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                found = _Sample(data, bounds)
                asked = np.isin(found.at, _marked(batch.column(2).slice(first, len(bounds) - 1), bounds))
                sizes = (found.high - found.low + 1)[asked]
                start = np.repeat(found.low[asked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                key, text = found.hashes(start, LENGTH), np.repeat(found.text[asked], sizes)
                yield from _packed_entries(_entries(batch.column(0).slice(first, len(bounds) - 1), text, start - bounds[text], key, key, parts))

    unsure = _with_flags(docs, places=flags.filter("NOT repeats")).filter("places IS NOT NULL")
    single = staged(_compare(unsure.mapInArrow(strings, PACKED), parts).filter("repeats"), "string-flags")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, bounds in text_blocks(batch.column(1)):
                n = len(bounds) - 1
                found = _Sample(data, bounds)
                whole = np.isin(found.at, _marked(batch.column(2).slice(first, n), bounds))
                alone = _marked(batch.column(3).slice(first, n), bounds)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.concatenate([found.low[whole], alone]), 1)
                np.add.at(change, np.concatenate([found.high[whole], alone]) + LENGTH, -1)
                gone = np.cumsum(change)[:-1] > 0
                spans, kept = [], []
                for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
                    edges = np.flatnonzero(np.diff(gone[begin:end].astype(np.int8), prepend=0, append=0)).reshape(-1, 2)
                    spans.append([{"start": a, "end": b} for a, b in edges.tolist()])
                    kept.append(data[begin:end][~gone[begin:end]].tobytes())
                columns = [batch.column(0).slice(first, n), pa.array(np.diff(bounds)), pa.array(spans, span_type), pa.array(kept, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    flagged = _with_flags(docs, whole=flags.filter("repeats"), alone=single)
    return flagged.mapInArrow(cut, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
