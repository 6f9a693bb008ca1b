"""Tables whose ids repeat or are missing, for operators that name documents by id."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.staging import staged

#: The column that keeps the ids which a table came with.
GIVEN_ID = "id as given"


def renumbered(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame | None:
    """`docs` with an id of its own for every row and the former one as GIVEN_ID; None if all ids are unique already.

    The new ids keep the order of the old ones, with missing ids last. Rows that share
    an id, however many, are spread over all tasks.
    """
    rows, ids = docs.agg(F.count("*"), F.count_distinct(doc_id)).first()
    if rows == ids:
        return None
    in_order = docs.withColumn(GIVEN_ID, F.col(doc_id)).orderBy(F.col(doc_id).asc_nulls_last(), F.monotonically_increasing_id())
    return staged(in_order.withColumn(doc_id, F.monotonically_increasing_id()), "renumbered-rows")


def judged_by_row(docs: DataFrame, keep: Callable[[DataFrame], DataFrame], doc_id: str = "doc_id") -> DataFrame:
    """`keep(docs)`, for a function that drops documents by id, so that no row goes because of another with its id."""
    rows = renumbered(docs, doc_id)
    if rows is None:
        return keep(docs)
    return keep(rows).withColumn(doc_id, F.col(f"`{GIVEN_ID}`")).select(docs.columns)
