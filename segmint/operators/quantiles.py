"""Exact and approximate quantiles of many columns at once.

`exact_quantiles` gives the linearly interpolated quantile (sorted values,
position (n - 1) * q), the definition pandas and DuckDB's `quantile_cont`
use. Spark's own exact `percentile` merges every distinct value of a column in
one task, so it can't be used on large columns.

Instead, each wanted rank is found by radix selection. The first pass counts the
values of every column by sign and power of two and finds the bin that holds the
rank. Each further pass divides that bin's range into BINS equal ones and counts
again, until a bin holds a single value. Within a power of two, the doubles run out
after four such passes, however the values are distributed. All ranks of all columns
share a pass, tasks hold at most BINS counts for each rank, and the driver receives
one row for each rank and pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from segmint.functions.columns import nan_to_null

DEFAULT_ACCURACY = 10_000
#: Ranges that one pass tells apart in each bin of the pass before.
BINS = 8192


def _numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[nan_to_null(F.col(c).cast("double")).alias(f"c{i}") for i, c in enumerate(columns)])


def _magnitude(x: Column) -> Column:
    """A whole number for the sign and power of two of `x`, in the order of the values; 0 for zero."""
    power = F.least(F.floor(F.log2(F.abs(x))), F.lit(1024)) + 1100
    return F.when(x == 0, F.lit(0).cast("long")).when(x < 0, -power).otherwise(power)


def _values_at(data: DataFrame, ranks: dict[int, set[int]]) -> dict[tuple[int, int], float]:
    """The value at each (column, rank) of the columns c0, c1, ...; ranks count from 0."""
    found: dict[tuple[int, int], float] = {}
    # (column, its range still open) to the ranks wanted there, each with its place in the range.
    ranges = {(column, None): {rank: rank for rank in wanted} for column, wanted in ranks.items() if wanted}
    while ranges:
        numbered, entries = list(ranges), []
        for number, (column, ends) in enumerate(numbered):
            x = F.col(f"c{column}")
            if ends is None:
                inside, place = x.isNotNull(), _magnitude(x)
            else:
                low, high = ends
                inside, place = x.between(low, high), F.floor((x - low) / (high - low) * BINS)
            entries.append(F.when(inside, F.struct(F.lit(number).alias("number"), place.alias("bin"), x.alias("x"))))
        counts = data.select(F.explode(F.array(*entries)).alias("e")).filter("e IS NOT NULL").groupBy("e.number", "e.bin")
        counts = counts.agg(F.count("*").alias("n"), F.min("e.x").alias("low"), F.max("e.x").alias("high"))
        upto = F.sum("n").over(Window.partitionBy("number").orderBy("bin"))
        wanted = F.array(*[F.array(*[F.lit(place).cast("long") for place in ranges[r].values()]) for r in numbered])
        counts = counts.withColumn("upto", upto).withColumn("before", F.col("upto") - F.col("n"))
        holds_one = F.exists(F.element_at(wanted, F.col("number") + 1), lambda place: (place >= F.col("before")) & (place < F.col("upto")))
        narrower: dict[tuple[int, tuple[float, float] | None], dict[int, int]] = {}
        for row in counts.filter(holds_one).collect():
            column = numbered[row.number][0]
            for rank, place in ranges[numbered[row.number]].items():
                if row.before <= place < row.upto:
                    if row.low == row.high:
                        found[column, rank] = row.low
                    else:
                        narrower.setdefault((column, (row.low, row.high)), {})[rank] = place - row.before
        ranges = narrower
    return found


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[str, list[float | None]]:
    """Exact interpolated quantiles; nulls and NaN are ignored.

    Returns, per column, one value per probability (None for a column with no
    values). The input should be persisted by the caller when it is expensive,
    since it is scanned up to six times, small whole numbers three times.
    """
    data = _numeric(df, columns)
    counts = data.agg(*[F.count(c) for c in data.columns]).first()
    places = {i: [(n - 1) * q for q in probs] if n else [] for i, n in enumerate(counts)}
    values = _values_at(data, {i: {f(p) for p in at for f in (math.floor, math.ceil)} for i, at in places.items()})

    def quantile(column: int, place: float) -> float:
        low, high = values[column, math.floor(place)], values[column, math.ceil(place)]
        return low if low == high else low + (high - low) * (place - math.floor(place))

    return {name: [quantile(i, p) for p in places[i]] or [None] * len(probs) for i, name in enumerate(columns)}


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = DEFAULT_ACCURACY
) -> dict[str, list[float | None]]:
    """Quantiles from `percentile_approx`: each is a value of the column whose
    rank is within n / accuracy of the wanted one. One aggregate, bounded memory."""
    data = _numeric(df, columns)
    row = data.agg(
        *[F.percentile_approx(F.col(f"c{i}"), probs, accuracy).alias(f"q{i}") for i in range(len(columns))]
    ).first()
    out: dict[str, list[float | None]] = {}
    for i, name in enumerate(columns):
        vals = row[f"q{i}"]
        out[name] = list(vals) if vals is not None else [None] * len(probs)
    return out


def quantiles(
    df: DataFrame, columns: list[str], probs: list[float], exact: bool = True
) -> dict[str, list[float | None]]:
    if exact:
        return exact_quantiles(df, columns, probs)
    return approx_quantiles(df, columns, probs)
