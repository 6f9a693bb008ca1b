"""Language of a text by cross-parsing: how few phrases of a language's known text it takes to write it.

Each language is a suffix automaton of some labelled text. Every word of a text is parsed
into the longest phrases that occur in it. The number of phrases, times the bits that name
a place in the known text, estimates the size of the text in this language; the lowest
estimate wins. Phrases end with a word, so frequent words are parsed once.
"""

from __future__ import annotations

import gc
import math
import operator
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Code points of labelled text behind the automata, all languages together, and of one document.
MODEL_CHARACTERS = 60_000
EXCERPT_CHARACTERS = 300
#: Language of a text without letters, or when none is known.
UNKNOWN = "und"

#: Phrase counts of this many words are remembered by each task.
REMEMBERED_WORDS = 200_000
#: Bits for the phrases of a text in one language; the counts of all languages share one number.
COUNT_BITS = 40

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def suffix_automaton(text: str) -> dict:
    """The start state of the smallest automaton that reads every substring of `text`.

    A state is a dictionary from the next character to the next state.
    """
    arcs, length, link, last = [{}], [0], [-1], 0
    for char in text:
        state, at, last = len(arcs), last, len(arcs)
        arcs.append({})
        length.append(length[at] + 1)
        link.append(0)
        while at >= 0 and char not in arcs[at]:
            arcs[at][char] = state
            at = link[at]
        if at < 0:
            continue
        target = arcs[at][char]
        if length[target] == length[at] + 1:
            link[state] = target
            continue
        copy = len(arcs)
        arcs.append(dict(arcs[target]))
        length.append(length[at] + 1)
        link.append(link[target])
        while at >= 0 and arcs[at].get(char) == target:
            arcs[at][char] = copy
            at = link[at]
        link[target] = link[state] = copy
    for state in arcs:
        for char, target in state.items():
            state[char] = arcs[target]
    return arcs[0]


def count_phrases(text: str, start: dict) -> int:
    """Longest matches needed to write `text`; a character the automaton never saw is a phrase of its own."""
    phrases, state = 0, start
    for char in text:
        longer = state.get(char)
        if longer is None:
            phrases += state is not start
            longer = start.get(char)
            if longer is None:
                phrases += 1
                longer = start
        state = longer
    return phrases + (state is not start)


class PhraseCounts(dict):
    """Word to its number of phrases in every language, filled as words appear."""

    def __init__(self, automata: list[dict]):
        super().__init__()
        self.automata = automata

    def __missing__(self, word: str) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        bounded = f" {word} "
        counts = self[word] = sum(count_phrases(bounded, start) << COUNT_BITS * i for i, start in enumerate(self.automata))
        return counts

    def of_text(self, text: str) -> list[int]:
        """Phrases of the whole text in each language."""
        total = sum(map(self.__getitem__, words_of(text)))
        return [total >> COUNT_BITS * i & (1 << COUNT_BITS) - 1 for i in range(len(self.automata))]


def sample_languages(labelled: DataFrame, lang: str = "lang", text: str = "text", characters: int = MODEL_CHARACTERS) -> dict[str, str]:
    """Known text of each language, from a sample of bounded size.

    Each language gives the same number of excerpts of EXCERPT_CHARACTERS code points,
    `characters` in total. Different excerpts are drawn in the order of their hashes,
    so copies count once. Rows without a language are left out.
    """
    excerpts = labelled.filter(F.col(lang).isNotNull()).select(F.col(lang).alias("lang"), F.substring(F.col(text), 1, EXCERPT_CHARACTERS).alias("excerpt"))
    excerpts = excerpts.filter(F.trim("excerpt") != "").distinct()
    n_languages = excerpts.select("lang").distinct().count()
    if not n_languages:
        return {}
    each = max(1, characters // EXCERPT_CHARACTERS // n_languages)
    drawn = excerpts.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"), "excerpt"))).filter(F.col("place") <= each)
    samples: dict[str, list[str]] = {}
    for row in drawn.orderBy("lang", "place").toLocalIterator():
        samples.setdefault(row.lang, []).extend(words_of(row.excerpt))
    return {language: f" {' '.join(words)} " for language, words in samples.items()}


def identify_languages(docs: DataFrame, samples: dict[str, str], text: str = "text") -> DataFrame:
    """`docs` with `lang_pred`, one of the languages of `samples`, and `score` added.

    `score` is 0 if another language fits as well and nears 1 the worse the others fit.
    Null, empty and letterless texts, and all texts if `samples` is empty, are `und`
    with score 0. Ties go to the language that comes first. Whole texts are read, each
    row by itself. Existing columns `lang_pred` and `score` are replaced.
    """
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")])
    text_at, schema = kept.columns.index(text), StructType([*kept.schema.fields]).add("lang_pred", "string").add("score", "double")
    names = schema.names

    languages = sorted(samples)
    bits = [math.log2(len(samples[language])) for language in languages]

    def identify(value: str | None, phrases: PhraseCounts) -> tuple[str, float]:
        if not languages or not value or not any(map(str.isalpha, value)):
            return UNKNOWN, 0.0
        (best, language), *others = sorted(zip(map(operator.mul, bits, phrases.of_text(value)), languages))
        return language, 1 - best / others[0][0] if others else 1.0

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gc.disable()  # the automata hold many small objects that stay alive
        phrases = PhraseCounts([suffix_automaton(samples[language]) for language in languages])
        try:
            for batch in batches:
                found = [identify(value.as_py(), phrases) for value in batch.column(text_at)]
                columns = [pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())]
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names)
        finally:
            phrases.automata.clear()
            gc.enable()
            gc.collect()  # states refer to each other, and Spark keeps the Python process

    return kept.mapInArrow(per_task, schema)
