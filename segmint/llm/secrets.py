"""Secrets left in text: keys and passwords by form, and random strings by how badly they compress.

A tokenizer's vocabulary covers natural text with long tokens. A random string falls
apart into short ones, so few characters per token expose it. Digests and identifiers
look random too, but are no secrets by themselves and are left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.llm.byte_bpe import SPLIT_PATTERN, parse_ranks

ASSIGNMENT = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_RUN = r"[0-9a-f]{32,}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "random"]
BASE_KINDS = KINDS[:3]

#: What may be a random string: an unbroken run of key characters.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
#: Digests by their usual lengths, UUIDs, plain numbers and names of constants.
IDENTIFIER = (
    r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})"
    r"|(?:[0-9A-F]{32}|[0-9A-F]{40}|[0-9A-F]{64})"
    r"|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
    r"|[0-9+/_=-]+|_*[A-Z]{1,19}(?:_+[A-Z]{1,19})+_*"
)
#: Names and folders before or after a random string end at these, but it may hold some itself.
PART = r"[^=/_]+"
LEAST_CHARS = 20
#: Under this many characters per token a string counts as random.
CHARS_PER_TOKEN = 2.0


def secret_spans(text: Column, rank_file: bytes, chars_per_token: float = CHARS_PER_TOKEN) -> Column:
    """Spans (kind, start, end) of the secrets in each text, in code points, end exclusive.

    Spans of one kind never overlap, those of different kinds may. Null and empty text have none.
    """

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        import tiktoken

        encoding = tiktoken.Encoding("secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=parse_ranks(rank_file), special_tokens={})
        assignment = re.compile(ASSIGNMENT, re.ASCII | re.IGNORECASE)
        access, hexed, candidate, identifier, part = map(re.compile, (ACCESS_KEY, HEX_RUN, CANDIDATE, IDENTIFIER, PART))

        def excess(text: str) -> float:
            """How many characters `text` is short of those that its tokens would cover in natural text."""
            return chars_per_token * len(encoding.encode_ordinary(text)) - len(text)

        def is_random(text: str) -> bool:
            return len(text) >= LEAST_CHARS and not identifier.fullmatch(text) and excess(text) > 0

        def random_run(text: str) -> tuple[int, int] | None:
            """Where the random string in a candidate lies: all of it, or the successive parts with the largest excess."""
            if identifier.fullmatch(text):
                return None
            if is_random(text):
                return 0, len(text)
            best, run, total, begin = 0.0, None, 0.0, 0
            for m in part.finditer(text):
                if total <= 0:
                    total, begin = 0.0, m.start()
                total += excess(m[0])
                if total > best:
                    best, run = total, (begin, m.end())
            return run if run and is_random(text[slice(*run)]) else None

        def found(text: str) -> list[dict]:
            spans = [(m.start(), 0, m.end()) for m in assignment.finditer(text) if len(m[2]) >= 8]
            spans += [(m.start(), 1, m.end()) for m in access.finditer(text)]
            spans += [(m.start(), 2, m.end()) for m in hexed.finditer(text)]
            for m in candidate.finditer(text):
                if run := random_run(m[0]):
                    spans.append((m.start() + run[0], 3, m.start() + run[1]))
            return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(spans)]

        for texts in batches:
            yield pd.Series([found(t) if t else [] for t in texts])

    scan.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(scan, "array<struct<kind string, start long, end long>>")(text)


def joined(spans: Column) -> Column:
    """`kind:start:end` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, rank_file: bytes, text: str = "text") -> DataFrame:
    """`docs` with `secrets`, the spans found in each whole text, added."""
    return docs.withColumn("secrets", secret_spans(F.col(text), rank_file))
