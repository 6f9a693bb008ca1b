"""Byte-level BPE encoding and decoding of text columns.

The merge table is compiled into a finite-state transducer over bytes. Its states
are found lazily by the subset construction for transducers: a state holds every
token that could still be in progress at this point of the input, each with the
tokens it would commit to. A token is emitted as soon as all of them agree on it,
which happens after a bounded number of further bytes. Which tokens may follow
each other is decided by the merge table itself, so the output is that of merging
the lowest-ranked pair first.
"""

from __future__ import annotations

import base64
import codecs
import gc
from array import array
from collections.abc import Iterable, Iterator

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from segmint.llm.text_arrays import release_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Lazily built states, and bytes of remembered pieces for each of them, before they are
#: forgotten and rebuilt. Together they take up to 250 MB in every Python worker.
MAX_STATES = 120_000
PIECE_BYTES_PER_STATE = 35
#: Bytes of text whose results are handed to Spark together.
OUTPUT_BYTES = 1 << 20
#: Tokens joined before their bytes go through the UTF-8 decoder.
DECODE_BLOCK = 4096


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from the text of a `.tiktoken` rank file."""
    ranks = {}
    for line in content.splitlines():
        if line.strip():
            token, rank = line.split()
            ranks[base64.b64decode(token)] = int(rank)
    return ranks


def merge(piece: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """Plain BPE with the merges ranked before `below`: lowest rank first, leftmost first."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(a + b, below), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


class _State:
    """Tokens in progress: (place in the trie of tokens, token before it, tokens not yet emitted)."""

    __slots__ = ("open", "arcs")

    def __init__(self, open_tokens: tuple):
        self.open = open_tokens
        self.arcs: dict[int, tuple[_State, tuple]] = {}


#: Stands for the token before the first one.
NOTHING = -1


class _Halves(dict):
    """Token to the two tokens whose merge made it; nothing for a single byte; more if merging never makes it."""

    def __init__(self, ranks: dict[bytes, int], bytes_of: dict[int, bytes]):
        super().__init__()
        self.ranks, self.bytes_of = ranks, bytes_of

    def __missing__(self, token: int) -> tuple[int, ...]:
        parts = merge(self.bytes_of[token], self.ranks, token)
        self[token] = made_of = tuple(map(self.ranks.__getitem__, parts)) if len(parts) > 1 else ()
        return made_of


class Transducer:
    """Maps the bytes of one piece of text to its BPE tokens, given and returned as ranks."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.ranks = ranks
        self.max_states = max_states
        self.past_ranks = max(ranks.values(), default=0) + 1
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.halves = _Halves(ranks, self.bytes_of)
        self.trie, self.token_at = self._trie_of_tokens()
        self.reset()

    def _trie_of_tokens(self) -> tuple[dict[int, int], list[int | None]]:
        """(256 * place + byte to the next place, token that ends at each place)."""
        steps, token_at = {}, [None]
        for token, rank in self.ranks.items():
            place = 0
            for byte in token:
                step = place << 8 | byte
                place = steps.get(step)
                if place is None:
                    place = steps[step] = len(token_at)
                    token_at.append(None)
            token_at[place] = rank
        return steps, token_at

    def reset(self) -> None:
        self.start = _State(((0, NOTHING, ()),))
        self.states = {self.start.open: self.start}
        self.fits: dict[tuple[int, int], bool] = {}
        gc.collect()  # states refer to each other

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging the joined bytes gives back exactly these two tokens.

        Undoes the merges next to the boundary, latest first. The tokens stand
        unless the parts facing each other would have merged before that.
        """
        ranks, bytes_of, halves, before = self.ranks, self.bytes_of, self.halves, self.past_ranks
        if len(halves[right]) > 2:
            return False
        while left != NOTHING:
            if ranks.get(bytes_of[left] + bytes_of[right], before) < before:
                return False
            of_left, of_right = halves[left], halves[right]
            if of_left and (left > right or not of_right):
                before, left = left, of_left[1]
            elif of_right:
                before, right = right + 1, of_right[0]
            else:
                break
        return True

    def _arc(self, state: _State, byte: int) -> tuple[_State, tuple]:
        """Build the transition on `byte`: the next state and the tokens now certain."""
        next_place, token_at, known = self.trie.get, self.token_at, self.fits
        still_open, done = [], None
        for place, before, pending in state.open:
            place = next_place(place << 8 | byte)
            if place is not None:
                still_open.append((place, before, pending))
                if done is None:
                    token = token_at[place]
                    if token is not None:
                        fits = known.get((before, token))
                        if fits is None:
                            fits = known[before, token] = self._may_follow(before, token)
                        if fits:
                            done = (0, token, (*pending, token))
        still_open.append(done)
        first, last, shared = still_open[0][2], done[2], 0
        if first and first[0] == last[0]:
            for tokens in zip(*[pending for _, _, pending in still_open]):
                if tokens.count(tokens[0]) < len(tokens):
                    break
                shared += 1
        if shared:
            still_open = [(place, before, pending[shared:]) for place, before, pending in still_open]
        key = tuple(still_open)
        target = self.states.get(key)
        if target is None:
            if len(self.states) >= self.max_states:
                state.arcs.clear()  # the only way left to the old states
                self.reset()
            target = self.states[key] = _State(key)
        arc = state.arcs[byte] = (target, first[:shared])
        return arc

    def _last_tokens(self, state: _State, byte: int) -> tuple[int, ...]:
        """The tokens not yet emitted if the piece ends with `byte`. That takes no new state."""
        next_place, token_at, known = self.trie.get, self.token_at, self.fits
        for place, before, pending in state.open:
            place = next_place(place << 8 | byte)
            if place is not None:
                token = token_at[place]
                if token is not None:
                    fits = known.get((before, token))
                    if fits is None:
                        fits = known[before, token] = self._may_follow(before, token)
                    if fits:
                        return (*pending, token)
        raise ValueError(f"no token for byte {byte}")

    def encode(self, piece: bytes) -> list[int]:
        state, out = self.start, []
        for byte in piece[:-1]:
            state, certain = state.arcs.get(byte) or self._arc(state, byte)
            if certain:
                out += certain
        if piece:
            out += self._last_tokens(state, piece[-1])
        return out


class PieceIds(dict):
    """Piece of text to its packed token ids, filled by the transducer as pieces appear."""

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        super().__init__()
        self.transducer = Transducer(ranks, max_states)
        self.max_size = PIECE_BYTES_PER_STATE * max_states
        self.ranks = ranks
        self.size = 0

    def forget(self) -> None:
        """Free all pieces and states; they are found again when needed."""
        self.clear()
        self.transducer.reset()

    def __missing__(self, piece: str) -> bytes:
        raw = piece.encode("utf-8")
        self.size += len(raw)
        if self.size > self.max_size:
            self.clear()
            self.size = len(raw)
        rank = self.ranks.get(raw)
        ids = array("I", self.transducer.encode(raw) if rank is None else (rank,)).tobytes()
        self[piece] = ids
        return ids


def decode_stream(ids: Iterable[int], token_bytes: dict[int, bytes], block: int = DECODE_BLOCK) -> Iterator[str]:
    """Text of a stream of token ids, piecewise.

    The UTF-8 decoder keeps its state between blocks, so a character whose bytes
    lie in two tokens comes out whole. Bytes that are no UTF-8 give U+FFFD.
    """
    machine = codecs.getincrementaldecoder("utf-8")(errors="replace")
    buffer = []
    for i in ids:
        buffer.append(token_bytes[i])
        if len(buffer) == block:
            yield machine.decode(b"".join(buffer))
            buffer.clear()
    yield machine.decode(b"".join(buffer), final=True)


def decode_column(ids: Column, rank_file: bytes) -> Column:
    """Text of packed token ids. Null gives the empty text."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token_bytes = {rank: token for token, rank in parse_ranks(rank_file).items()}
        for packed in batches:
            yield pd.Series(["".join(decode_stream(memoryview(p).cast("I"), token_bytes)) if p else "" for p in packed])

    decode.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, rank_file: bytes, text: str = "text", pattern: str = SPLIT_PATTERN, decode: bool = False, max_states: int = MAX_STATES) -> DataFrame:
    """`docs` with `token_ids` and `n_tokens` added, and with `decode` also `decoded`, the text of the ids.

    `token_ids` are packed as little-endian unsigned 32-bit integers. Each match of
    `pattern` is encoded by itself; special tokens are ordinary text. Null and empty
    text give an empty value. Columns of these names that `docs` already has are
    replaced. Every row is encoded by itself, whatever its id. Fewer `max_states` take
    less memory and more time.
    """
    added = [("token_ids", "binary"), ("n_tokens", "long")] + [("decoded", "string")] * decode
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in dict(added) or c == text])
    schema = StructType(kept.schema.fields)
    names = [c for c in kept.columns if c.lower() not in dict(added)]
    out = StructType([schema[c] for c in names])
    for name, kind in added:
        out = out.add(name, kind)
    text_at, others_at = kept.columns.index(text), [kept.columns.index(c) for c in names]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        ranks, split = parse_ranks(rank_file), regex.compile(pattern)
        pieces = PieceIds(ranks, max_states)
        token_bytes = {rank: token for token, rank in ranks.items()} if decode else {}
        gc.disable()  # the transducer holds many small objects that stay alive
        try:
            for batch in batches:
                texts, others = batch.column(text_at), [batch.column(i) for i in others_at]
                first, size, ids = 0, 0, []
                for i, value in enumerate(texts, 1):
                    value = value.as_py() or ""
                    ids.append(b"".join(map(pieces.__getitem__, split.findall(value))))
                    size += len(value)
                    if size >= OUTPUT_BYTES or i == len(texts):
                        columns = [pa.array(ids, pa.binary()), pa.array([len(x) // 4 for x in ids], pa.int64())]
                        if decode:
                            columns.append(pa.array(["".join(decode_stream(memoryview(x).cast("I"), token_bytes)) for x in ids], pa.string()))
                        yield pa.RecordBatch.from_arrays([*(c[first:i] for c in others), *columns], out.names)
                        first, size, ids = i, 0, []
        finally:
            pieces.forget()  # Spark keeps the Python process for later tasks
            gc.enable()
            release_memory()

    return kept.mapInArrow(encode, out)
