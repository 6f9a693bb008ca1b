"""How far the distribution of columns has moved between two tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Value ranges of each column that are summed side by side.
RANGES = 256


def value_counts(training: DataFrame, uploads: DataFrame, columns: list[str]) -> DataFrame:
    """(Feature, value, training, uploads): how often each finite value occurs on either side."""

    def long(df: DataFrame, in_training: int) -> DataFrame:
        values = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], columns, "Feature", "value")
        finite = F.abs("value") < float("inf")  # NaN is larger than infinity
        return values.where(finite).withColumns({"training": F.lit(in_training), "uploads": F.lit(1 - in_training)})

    both = long(training, 1).unionByName(long(uploads, 0))
    return both.groupBy("Feature", "value").agg(F.sum("training").alias("training"), F.sum("uploads").alias("uploads"))


def feature_drift(counts: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: values and exact median on both sides, and the largest gap between their distributions.

    `counts` comes from `value_counts` and is read three times, so pass a written copy.
    The gap is the two-sample Kolmogorov-Smirnov statistic. Running totals are taken
    within ranges of values and shifted by the ranges below, so no column ends up in a
    single task. A side without values has a null median, and drift is then null.
    """
    steps = F.percentile_approx("value", [i / RANGES for i in range(1, RANGES)], 10 * RANGES)
    edges = counts.groupBy("Feature").agg(steps.alias("edges"))
    ranged = counts.join(F.broadcast(edges), "Feature")
    ranged = ranged.withColumn("range", F.size(F.filter("edges", lambda edge: edge < F.col("value")))).drop("edges")

    below = Window.partitionBy("Feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("Feature")
    upto = Window.partitionBy("Feature", "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sides = ["training", "uploads"]
    sums = ranged.groupBy("Feature", "range").agg(*[F.sum(s).alias(s) for s in sides])
    shifts = sums.select(
        "Feature", "range",
        *[F.coalesce(F.sum(s).over(below), F.lit(0)).alias(f"{s}_below") for s in sides],
        *[F.sum(s).over(whole).alias(f"{s}_rows") for s in sides],
    )
    running = ranged.select("Feature", "range", "value", *[F.sum(s).over(upto).alias(s) for s in sides])
    running = running.join(F.broadcast(shifts), ["Feature", "range"])
    running = running.withColumns({s: F.col(s) + F.col(f"{s}_below") for s in sides})

    def median(side: str) -> Column:
        rows = F.col(f"{side}_rows")
        lower, upper = [F.min(F.when((rows > 0) & (2 * F.col(side) >= rows + more), F.col("value"))) for more in (0, 1)]
        return (lower / 2 + upper / 2).alias(f"{side}_median")

    gap = F.abs(F.try_divide("training", "training_rows") - F.try_divide("uploads", "uploads_rows"))
    found = running.groupBy("Feature").agg(
        *[F.max(f"{s}_rows").alias(f"{s}_rows") for s in sides], *[median(s) for s in sides], F.max(gap).alias("drift")
    )
    features = counts.sparkSession.createDataFrame([(c,) for c in columns], "Feature string")
    return features.join(found, "Feature", "left").select(
        "Feature",
        F.coalesce("training_rows", F.lit(0)).alias("training_rows"),
        F.coalesce("uploads_rows", F.lit(0)).alias("upload_rows"),
        "training_median",
        F.col("uploads_median").alias("upload_median"),
        "drift",
    )
