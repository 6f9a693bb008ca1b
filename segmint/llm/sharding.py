"""Shards of near equal bytes whose documents have similar metadata, by a k-d tree.

All rows start in one node. Each level splits every node at its byte-weighted median
along the metadata dimension in which it is widest, until the leaves are small enough.
Medians are found by repeated histograms: only their bins reach the driver, whatever
the number of rows. Everything is a DataFrame aggregate or projection.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.llm.staging import staged

#: Metadata values and tie-breaking hashes take this many bits each of a sort key.
BITS = 31
#: Histogram bins of all nodes together; more nodes get fewer bins each and more passes.
BINS = 65_536
MAX_DEPTH = 12
#: A median is near enough when the bin around it holds this share of its node.
NEAR = 0.0005
#: Rows numbered by one task at a time, and such runs per shard.
ROWS_PER_RUN = 1_000
MAX_RUNS = 4_096


def text_order(value: Column) -> Column:
    """A long that sorts like the first seven bytes of a text."""
    return F.conv(F.rpad(F.substring(F.hex(value.cast("binary")), 1, 14), 14, "0"), 16, 10).cast("long")


def _by_node(values: list) -> Column:
    """The value of the row's node."""
    return F.element_at(F.array(*map(F.lit, values)), F.col("node") + 1)


def _median_cuts(rows: DataFrame, key: Column, totals: list[int]) -> list[int]:
    """For each node the smallest key of its right half by bytes."""
    nodes = len(totals)
    bins = max(16, BINS // nodes)
    low, width, before = [0] * nodes, [(1 << 2 * BITS) // bins + 1] * nodes, [0] * nodes
    done = [total == 0 for total in totals]
    cuts = [0] * nodes
    while not all(done):
        past = rows.filter(~_by_node(done)).select("node", "size", (key - _by_node(low)).alias("past"), _by_node(width).alias("width"))
        binned = past.filter("past >= 0").select("node", "size", F.expr("past div width").alias("bin")).filter(F.col("bin") < bins)
        found = binned.groupBy("node", "bin").agg(F.sum("size").alias("size")).collect()
        weights: dict[int, dict[int, int]] = {}
        for row in found:
            weights.setdefault(row.node, {})[row.bin] = row["size"]
        for node, in_bin in weights.items():
            half, so_far = totals[node] / 2, before[node]
            for place in sorted(in_bin):
                if so_far + in_bin[place] >= half:
                    break
                so_far += in_bin[place]
            weight = in_bin[place]
            low[node] += place * width[node]
            if width[node] == 1 or weight <= NEAR * totals[node]:
                cuts[node] = low[node] + (width[node] if so_far + weight - half <= half - so_far else 0)
                done[node] = True
            else:
                before[node], width[node] = so_far, -(-width[node] // bins)
    return cuts


def kd_shards(docs: DataFrame, size: Column, dimensions: dict[str, Column], target_bytes: int | None = None, depth: int | None = None,
              doc_id: str = "doc_id", keep: dict[str, Column] | None = None) -> DataFrame:
    """doc_id, size, the `keep` columns, `shard` and a gapless `slot` in the shard for every row.

    `dimensions` are columns of type long; null sorts first. Give the `target_bytes` of
    a shard or the `depth` of the tree, which makes 2 ** depth shards. Rows alike in
    all dimensions, even identical ones, are dealt by a hash, so a hot value is split too.
    An empty table gives no rows.
    """
    names = [f"d{i}" for i in range(len(dimensions))]
    slim = staged(
        docs.select(F.col(doc_id).alias("doc_id"), size.cast("long").alias("size"), *[c.alias(n) for n, c in (keep or {}).items()],
                    *[c.cast("long").alias(n) for n, c in zip(names, dimensions.values())], F.monotonically_increasing_id().alias("row")),
        "shard-rows",
    )
    spans = slim.agg(F.count("*").alias("rows"), F.sum("size").alias("bytes"), *[f(n).alias(f.__name__ + n) for n in names for f in (F.min, F.max)]).first()
    if depth is None:
        depth = math.ceil(math.log2(max(1, (spans["bytes"] or 0) / target_bytes)))
    if depth > MAX_DEPTH:
        raise ValueError(f"{2**depth} shards; at most {2**MAX_DEPTH} can be made at once")

    tie = F.xxhash64("doc_id", "row").bitwiseAND((1 << BITS) - 1)
    rows = slim.withColumn("tie", tie).withColumn("node", F.lit(0))
    for n in names:
        least, most = spans["min" + n] or 0, spans["max" + n] or 0
        scaled = (F.coalesce(F.col(n), F.lit(least)) - least).cast("double") / max(1, most - least) * ((1 << BITS) - 1)
        rows = rows.withColumn(n, scaled.cast("long"))
    for level in range(depth):
        nodes = 2**level
        ranges = {r.node: r for r in rows.groupBy("node").agg(F.sum("size").alias("bytes"), *[(F.max(n) - F.min(n)).alias(n) for n in names]).collect()}
        widest = [max(range(len(names)), key=lambda d: ranges[i][names[d]]) if i in ranges else 0 for i in range(nodes)]
        value = F.element_at(F.array(*names), _by_node(widest) + 1)
        key = F.shiftleft(value, BITS).bitwiseOR(F.col("tie"))
        cuts = _median_cuts(rows, key, [ranges[i]["bytes"] if i in ranges else 0 for i in range(nodes)])
        rows = staged(rows.withColumn("node", F.col("node") * 2 + (key >= _by_node(cuts)).cast("int")), "tree-level")

    runs = min(MAX_RUNS, max(1, spans["rows"] // 2**depth // ROWS_PER_RUN))
    placed = rows.select("doc_id", "size", *(keep or {}), F.col("node").alias("shard"), F.pmod("tie", F.lit(runs)).alias("run"))
    placed = staged(placed, "placed-rows")
    earlier = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("shard", "run").count().select("shard", "run", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "run").orderBy("doc_id", "size"))
    numbered = placed.withColumn("number", number).join(F.broadcast(offsets), ["shard", "run"])
    return numbered.select("doc_id", "size", *(keep or {}), "shard", (F.col("offset") + F.col("number") - 1).alias("slot"))
