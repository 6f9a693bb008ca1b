"""From raw documents to training tokens, in five stages.

Each stage takes what the stage before it kept, and its decisions take effect: rejected
documents, exact copies, near copies and documents with benchmark items are gone from
its result. The last stage turns the remaining texts into token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.llm.byte_bpe import encode_documents
from segmint.llm.decontamination import drop_contaminated
from segmint.llm.exact_dedup import drop_exact_duplicates
from segmint.llm.jobs import tokenizer_file
from segmint.llm.near_duplicates import keep_one_of_each
from segmint.llm.quality import keep_accepted
from segmint.llm.staging import staged
from segmint.sources.tables import read_table

#: The encoder runs in processes that the stages before have used, so it gets by with less memory here.
ENCODER_STATES = 40_000


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_accepted(docs, read_table(spark, tables, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return keep_one_of_each(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """doc_id, lang, source, token_ids (packed little-endian unsigned 32-bit integers) and n_tokens."""
    encoded = encode_documents(docs, tokenizer_file("byte_bpe_50k.tiktoken"), max_states=ENCODER_STATES)
    return encoded.select("doc_id", "lang", "source", "token_ids", "n_tokens")


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents of the folder `tables`, each reading what the last one wrote."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
