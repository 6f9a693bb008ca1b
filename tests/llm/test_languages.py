"""Language identification: the automaton against substring search, and accuracy on held-out documents."""

from __future__ import annotations

import os
import random

from segmint.llm import languages
from segmint.llm.jobs import identify_languages_job


def phrases_by_search(text: str, known: str) -> int:
    phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in known:
            end += 1
        phrases, start = phrases + 1, end
    return phrases


def test_phrases_are_the_longest_substrings():
    rng = random.Random(2)
    for letters in ("ab", "abcd", "aé語"):
        known = "".join(rng.choices(letters, k=300))
        start = languages.suffix_automaton(known)
        for _ in range(50):
            text = "".join(rng.choices(letters + "x", k=rng.randint(0, 60)))
            assert languages.count_phrases(text, start) == phrases_by_search(text, known)


def test_held_out_documents_get_their_language(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "lang")
    found = identify_languages_job(spark, tables)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    rows = docs.join(found, "doc_id").toPandas()
    assert len(rows) == docs.count()
    held_out = rows[rows.held_out & rows.lang.notna() & (rows.lang_pred != "und")]
    assert (held_out.lang == held_out.lang_pred).mean() > 0.97
    assert rows.score.between(0, 1).all()


def test_texts_without_letters_are_undetermined(spark, docs, no_docs):
    samples = {"aa": " one two threee ", "bb": " eins zwei drei "}
    texts = [(1, None, 5), (1, "", 5), (None, "12 ... ²", 5), (2, "one two", 5), (2, "one two", 5), (3, "EINS, zwei!" * 5000, 5), (4, "語", 5)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, score int")
    got = sorted((r.doc_id or 0, r.lang_pred, r.score > 0) for r in languages.identify_languages(rows, samples).collect())
    assert got == [(0, "und", False), (1, "und", False), (1, "und", False), (2, "aa", True), (2, "aa", True), (3, "bb", True), (4, "aa", False)]
    assert languages.identify_languages(no_docs, samples).count() == 0
    assert {r.lang_pred for r in languages.identify_languages(docs, languages.sample_languages(no_docs)).collect()} == {"und"}
    assert {r.lang_pred for r in languages.identify_languages(rows, {"aa": " one "}).filter("text = 'one two'").collect()} == {"aa"}
