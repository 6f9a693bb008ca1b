"""Exact duplicate documents, found with DataFrame functions only.

Texts are equal when they are identical after every run of white space is replaced
by one space. A few texts may account for a large part of the rows. Such heavy
hitters are found by counting with a bounded number of counters (Misra-Gries),
their exact counts and winners are broadcast, and their rows are decided where they
lie. Only the remaining digests, none of which is frequent, are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.row_ids import judged_by_row
from segmint.llm.staging import id_list, staged

WHITESPACE_RUN = r"[\x20\x09-\x0D]+"

#: A digest with a larger share of the rows than this counts as frequent, so at most 1/share are broadcast.
FREQUENT_SHARE = 0.001

EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
  SELECT doc_id, sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g')) AS text_sha256
  FROM documents
)
SELECT doc_id,
       min(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept,
       text_sha256
FROM digests
WINDOW same AS (PARTITION BY text_sha256)
"""


def normalized_digest(text: Column) -> Column:
    """Hex SHA-256 of the text with white space normalised; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), WHITESPACE_RUN, " "), 256)


def exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float = FREQUENT_SHARE) -> DataFrame:
    """One row per document: the id that stays for its text, the group's size and whether the row stays.

    Of equal texts the smallest id stays. Rows that repeat that id stay with it, and a
    row without an id never stays beside one that has an id; a group without any id
    keeps all its rows. An empty table gives no rows.
    """
    digests = staged(docs.select(F.col(doc_id).alias("doc_id"), normalized_digest(F.col(text)).alias("text_sha256")), "digests")
    group = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]

    frequent = digests.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    winners = digests.join(F.broadcast(frequent), "text_sha256", "left_semi").groupBy("text_sha256").agg(*group)
    winners = staged(winners, "frequent-digests")

    same = Window.partitionBy("text_sha256")
    settled = digests.join(F.broadcast(winners), "text_sha256")
    others = digests.join(F.broadcast(winners), "text_sha256", "left_anti").select(
        "text_sha256", "doc_id", *[column.over(same).alias(name) for column, name in [(F.min("doc_id"), "keep_id"), (F.count("*"), "group_size")]]
    )
    return settled.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with one row for each text, that with the smallest id.

    Of rows that share this id, and of rows without any id, one stays as well.
    """

    def keep(docs: DataFrame) -> DataFrame:
        dropped = exact_duplicates(docs, doc_id, text).filter(~F.col("kept")).select(F.col("doc_id").alias(doc_id))
        return docs.join(id_list(dropped), doc_id, "left_anti").select(docs.columns)

    return judged_by_row(docs, keep, doc_id)
