"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segmint.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) of every node that has a link, root being the smallest node it is connected to.

    `links` holds pairs (a, b) in any order. Each pass hangs the neighbours of every
    node on the smallest of them, first the larger ones and then the smaller ones,
    until nothing changes; the number of passes grows with the logarithm of the size.
    """

    tree = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct()
    state = None
    while True:
        both = tree.unionByName(tree.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a <> b")
        tree = staged(smaller.unionByName(least.toDF("a", "b")).distinct(), "component-links")
        found = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return tree.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(tree.select("b", "b").distinct().toDF("node", "root"))
        state = found
