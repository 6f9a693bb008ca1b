"""Rows with repeated or missing ids: none is lost, none crashes an operator."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from segmint.llm import decontamination, exact_dedup, near_duplicates, quality, repeats, sharding, warc


@pytest.fixture(scope="module")
def rows(texts):
    """Two texts under one id, one row three times, and texts without an id."""
    long_text = texts[3]
    other, third = [text for i, text in texts.items() if i > 20 and len(text.split()) > 40][:2]
    return [(1, long_text), (1, other), (2, third), (2, third), (2, third), (None, long_text), (None, "alone"), (5, None)]


@pytest.fixture(scope="module")
def table(spark, rows):
    """The columns `shard`, `size` and `kept` are also names that operators use."""
    return spark.createDataFrame([(*row, "en", "web", 7, True) for row in rows], "doc_id long, text string, lang string, shard string, size int, kept boolean")


def pairs(df):
    return Counter((r.doc_id, r.text) for r in df.collect())


def test_one_row_of_each_text_stays(table, rows):
    expected = Counter({row for row in rows if row[0] is not None} | {(None, "alone")})
    exact = exact_dedup.drop_exact_duplicates(table)
    assert exact.columns == table.columns and pairs(exact) == expected
    assert pairs(near_duplicates.keep_one_of_each(table)) == expected


def test_only_rows_with_a_benchmark_item_go(spark, table, rows):
    benchmark = spark.createDataFrame([(1, " ".join(rows[1][1].split()[:30]))], "item_id long, text string")
    assert pairs(decontamination.drop_contaminated(table, benchmark)) == Counter(rows) - Counter([rows[1]])


def test_every_row_is_judged_by_its_own_text(spark, rows):
    """The word of the toxic documents is made up for this test."""
    words = rows[0][1].split()
    good = [(100 + i, " ".join(words[i : i + 60])) for i in range(40)]
    bad = [(200 + i, f"{text} zzgrubzz") for i, (_, text) in enumerate(good)]
    shared = [(1, good[20][1]), (1, bad[20][1])]
    docs = spark.createDataFrame([*good, *bad, *shared], "doc_id long, text string").withColumn("lang", F.lit("en"))
    labels = spark.createDataFrame([(i, 1, 0) for i, _ in good] + [(i, 0, 1) for i, _ in bad], "doc_id long, quality int, toxic int")
    kept = pairs(quality.keep_accepted(docs, labels))
    assert kept[shared[0]] == 1 and not any("zzgrubzz" in text for _, text in kept)


def test_repeats_are_cut_between_rows(table, rows):
    cut = repeats.remove_repeats(table).collect()
    assert Counter((r.doc_id, r.n_bytes) for r in cut) == Counter((i, len((t or "").encode())) for i, t in rows)
    whole = [bytes(r.kept).decode() for r in cut if r.kept and not r.removed]
    assert sorted(whole) == sorted({t for _, t in rows if t})


def test_a_repeated_row_is_dealt_to_all_shards(spark):
    same = spark.range(4000).select(F.when(F.col("id") < 1500, 1).otherwise(F.col("id")).alias("doc_id"), F.lit(100).alias("bytes"))
    shards = sharding.kd_shards(same, F.col("bytes"), {"bytes": F.col("bytes")}, depth=3).toPandas()
    sizes = shards.groupby("shard")["size"].sum()
    assert len(shards) == 4000 and len(sizes) == 8 and sizes.max() - sizes.min() <= 1000
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards.groupby("shard")["slot"])


def test_no_payload_is_lost(spark, table, rows, tmp_path):
    pages = table.select(F.col("doc_id").alias("page_id"), F.lit("http://a").alias("url"), F.col("text").alias("html"), "size")
    warc.write_archives(pages, str(tmp_path / "archive"))
    got = warc.read_archives(spark, str(tmp_path / "archive")).collect()
    assert len(got) == len(rows)
    assert {bytes(r.payload).decode() for r in got if r.payload is not None} == {t or "" for _, t in rows}
    warc.write_archives(pages.limit(0), str(tmp_path / "empty"))
    assert warc.read_archives(spark, str(tmp_path / "empty")).count() == 0


def test_the_pipeline_encodes_one_row_of_each_text(spark, table, rows, tmp_path):
    documents = table.select("doc_id", "text", "lang", F.lit("web").alias("source"), F.length("text").cast("long").alias("n_chars"))
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    leaked = rows[2][1].split()[:30]
    spark.createDataFrame([(1, " ".join(leaked))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert Counter(r.doc_id for r in tokens.collect()) == Counter([1, 1, None, 5])
    assert tokens.filter("n_tokens = 0").count() == 1
