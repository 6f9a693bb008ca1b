"""Intermediate tables of multi-pass operators, kept in the session's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.session import checkpoint_dir

#: Spark's switch for removing a query's shuffle files when it ends; it holds for frames made while it is on.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_path(df: DataFrame, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder; every call gives another."""
    return f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write `df` as Parquet to shared storage and continue from the written copy.

    Later passes re-read the copy instead of repeating the work upstream, and a
    lost executor costs a re-read. What was shuffled for it is removed at once, so the
    passes of an operator don't add up on the executors' disks.
    """
    path = shared_path(df, label)
    conf = df.sparkSession.conf
    before = conf.get(SHUFFLE_CLEANUP, "false")
    conf.set(SHUFFLE_CLEANUP, "true")
    try:
        written = df.select("*")
    finally:
        conf.set(SHUFFLE_CLEANUP, before)
    written.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids that are broadcast rather than shuffled with the texts they select.
BROADCAST_IDS = 1_000_000


def id_list(ids: DataFrame) -> DataFrame:
    """`ids`, a table of single ids, made ready to select rows of a table of texts.

    Up to BROADCAST_IDS of them are broadcast, so the texts stay where they are. More
    are joined by a shuffle.
    """
    ids = staged(ids.distinct(), "ids")
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
