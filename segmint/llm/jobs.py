"""Jobs over a folder of text tables: each takes a SparkSession and the folder and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.llm import (
    byte_bpe,
    collocations,
    decontamination,
    exact_dedup,
    languages,
    near_duplicates,
    quality,
    repeats,
    secrets,
    sharding,
    token_counts,
    warc,
)
from segmint.llm.staging import shared_path
from segmint.sources.tables import read_table


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file of the folder in TOKENIZER_DIR."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def encode_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document to BPE tokens and back: token count and digests of ids and text."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    encoded = byte_bpe.encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")
    )


def exact_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents repeat another's text, and which of each group stays."""
    return exact_dedup.exact_duplicates(read_table(spark, tables, "documents"))


def archive_pages_job(spark: SparkSession, tables: str) -> DataFrame:
    """Write all pages to deduplicated WARC archives and list the records read back from them."""
    pages = read_table(spark, tables, "pages")
    path = shared_path(pages, "warc")
    warc.write_archives(pages, path)
    return warc.read_archives(spark, path).drop("payload", "url")


def find_secrets_job(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = secrets.find_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")).select("doc_id", "secrets")

    def spans_of(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(spans_of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.KINDS],
        F.sha2(secrets.joined(spans_of(*secrets.BASE_KINDS)), 256).alias("base_sha256"),
        secrets.joined(F.col("secrets")).alias("spans"),
    )


def shard_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents to 16 shards of near equal bytes, alike in language, source and length."""
    text = F.coalesce(F.col("text"), F.lit(""))
    shards = sharding.kd_shards(
        read_table(spark, tables, "documents"),
        size=F.octet_length(text) + 1,
        dimensions={"lang": sharding.text_order(F.col("lang")), "source": sharding.text_order(F.col("source")), "length": F.octet_length(text)},
        depth=4,
        keep={"text_crc32": F.crc32(text.cast("binary"))},
    )
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))


def count_tokens_job(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2048 tokens."""
    counts = token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def classify_quality_job(spark: SparkSession, tables: str) -> DataFrame:
    """Perplexity of every document under a model of the trusted ones, and whether it is accepted."""
    return quality.classify_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))


def benchmark_contamination_job(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents hold which benchmark items, and how much of each."""
    return decontamination.find_contamination(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, tables, "documents"))


def remove_repeats_job(spark: SparkSession, tables: str) -> DataFrame:
    """Cut strings of 50 bytes or more that an earlier document has: sizes, spans and a digest of what remains."""
    cut = repeats.remove_repeats(read_table(spark, tables, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )


def identify_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones.

    A checksum of the id holds the other fifth out, so that they show how well it works.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False)))
    samples = languages.sample_languages(docs.filter("NOT held_out"))
    return languages.identify_languages(docs.drop("lang"), samples).select("doc_id", "held_out", "lang_pred", "score")


def mine_collocations_job(spark: SparkSession, tables: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, tables, "documents"))
