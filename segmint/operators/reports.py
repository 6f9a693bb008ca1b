"""Per-segment business reports over labelled customer rows.

Each report is one `groupBy(segment).agg(...)` with map-side partial
aggregation, so the shuffle carries at most one partial row per segment per
task however skewed the segments are. Shares of a total use a window over the
k aggregated rows only, never over customer rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from segmint.functions.columns import rnd
from segmint.operators.quantiles import quantiles
from segmint.schema import EDUCATION_ORDER, MARITAL_ORDER, MODEL_FEATURES


def _whole() -> Window:
    """A window over all (already aggregated) rows."""
    return Window.partitionBy()


def persona_table(catalog: DataFrame) -> DataFrame:
    """Cluster, persona, key traits and business action; missing texts are empty strings."""
    return catalog.select(
        F.col("Cluster").cast("int").alias("Cluster"),
        *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ["Persona", "Key_Traits", "Business_Action"]],
    ).orderBy("Cluster")


def cluster_share(labelled: DataFrame, cluster_col: str = "Cluster") -> DataFrame:
    """Rows per cluster and their share of all rows."""
    counts = labelled.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("rows"))
    return counts.select(
        F.col(cluster_col).cast("int").alias(cluster_col),
        "rows",
        (F.col("rows") / F.sum("rows").over(_whole())).alias("share"),
    ).orderBy(cluster_col)


def cluster_profile_means(
    labelled: DataFrame, key: str = "Cluster", features: list[str] = MODEL_FEATURES, digits: int = 2
) -> DataFrame:
    """Mean of every feature per key, unscaled, nulls skipped, rounded."""
    return (
        labelled.groupBy(key)
        .agg(*[rnd(F.avg(c), digits).alias(c) for c in features])
        .orderBy(key)
    )


def revenue_contribution(labelled: DataFrame, id_col: str = "ID") -> DataFrame:
    """Customers (non-null IDs), total spend and both shares per segment name.

    A share of a zero total is null.
    """
    g = labelled.groupBy("Cluster_Name").agg(
        F.count(id_col).alias("Customers"), F.sum("Total_Spend").alias("Total_Revenue")
    )
    return g.select(
        "Cluster_Name",
        "Customers",
        "Total_Revenue",
        rnd(F.try_divide(F.lit(100.0) * F.col("Customers"), F.sum("Customers").over(_whole())), 2).alias("Customer_Pct"),
        rnd(F.try_divide(F.lit(100.0) * F.col("Total_Revenue"), F.sum("Total_Revenue").over(_whole())), 2).alias("Revenue_Pct"),
    ).orderBy(F.desc("Revenue_Pct"), "Cluster_Name")


def rfm_summary(labelled: DataFrame) -> DataFrame:
    """Mean recency, frequency and monetary value per segment name (2 dp)."""
    return (
        labelled.groupBy("Cluster_Name")
        .agg(*[rnd(F.avg(c), 2).alias(c) for c in ["Recency_RFM", "Frequency_RFM", "Monetary_RFM"]])
        .orderBy("Cluster_Name")
    )


def promo_roi(labelled: DataFrame) -> DataFrame:
    """Response rate, average spend and deal dependency per segment name (3 dp)."""
    return (
        labelled.groupBy("Cluster_Name")
        .agg(
            rnd(F.avg("Promo_Responsive"), 3).alias("Promo_Response_Rate"),
            rnd(F.avg("Total_Spend"), 3).alias("Avg_Spend"),
            rnd(F.avg("Deal_Dependency"), 3).alias("Avg_Deal_Dependency"),
        )
        .orderBy(F.desc("Promo_Response_Rate"), "Cluster_Name")
    )


def channel_strategy(labelled: DataFrame) -> DataFrame:
    """Mean web and store purchase shares per segment name (3 dp)."""
    return (
        labelled.groupBy("Cluster_Name")
        .agg(*[rnd(F.avg(c), 3).alias(c) for c in ["Web_Purchase_Ratio", "Store_Purchase_Ratio"]])
        .orderBy("Cluster_Name")
    )


def discount_flags(labelled: DataFrame, exact: bool = True) -> DataFrame:
    """Add Discount_Addicted: deal dependency above 0.5 and spend per purchase
    below the global median (both strict; a null operand gives 0)."""
    median = quantiles(labelled, ["Avg_Spend_Per_Purchase"], [0.5], exact=exact)["Avg_Spend_Per_Purchase"][0]
    below = (
        F.col("Avg_Spend_Per_Purchase") < F.lit(median) if median is not None else F.lit(False)
    )
    flag = F.when((F.col("Deal_Dependency") > F.lit(0.5)) & below, 1).otherwise(0).cast("int")
    return labelled.withColumn("Discount_Addicted", flag)


def discount_risk(flagged: DataFrame) -> DataFrame:
    """Share of discount-addicted rows per segment name (3 dp)."""
    return (
        flagged.groupBy("Cluster_Name")
        .agg(rnd(F.avg("Discount_Addicted"), 3).alias("Discount_Addicted"))
        .orderBy("Cluster_Name")
    )


def clv_rows(labelled: DataFrame) -> DataFrame:
    """Add CLV_Proxy = spend per purchase × frequency × tenure (null if any is null)."""
    clv = (
        F.col("Avg_Spend_Per_Purchase").cast("double")
        * F.col("Frequency_RFM").cast("double")
        * F.col("Customer_Tenure").cast("double")
    )
    return labelled.withColumn("CLV_Proxy", clv)


def clv_summary(with_clv: DataFrame) -> DataFrame:
    """Mean lifetime-value proxy per segment name, rounded to a whole number."""
    return (
        with_clv.groupBy("Cluster_Name")
        .agg(rnd(F.avg("CLV_Proxy"), 0).alias("CLV_Proxy"))
        .orderBy(F.desc("CLV_Proxy"), "Cluster_Name")
    )


def cluster_summary(labelled: DataFrame, id_col: str = "ID") -> DataFrame:
    """One line per (Cluster, Cluster_Name): size, unrounded means and share of all rows."""
    means = {
        "Avg_Income": "Income",
        "Avg_Total_Spend": "Total_Spend",
        "Avg_Frequency": "Frequency_RFM",
        "Avg_Recency": "Recency_RFM",
        "Avg_Deal_Dependency": "Deal_Dependency",
        "Avg_Product_Variety": "Product_Variety",
        "Promo_Response_Rate": "Promo_Responsive",
        "Avg_Web_Ratio": "Web_Purchase_Ratio",
        "Avg_Store_Ratio": "Store_Purchase_Ratio",
    }
    g = labelled.groupBy("Cluster", "Cluster_Name").agg(
        F.count(id_col).alias("Customers"),
        F.count(F.lit(1)).alias("_rows"),
        *[F.avg(src).cast("double").alias(out) for out, src in means.items()],
    )
    return g.select(
        F.col("Cluster").cast("int").alias("Cluster"),
        "Cluster_Name",
        "Customers",
        *means.keys(),
        rnd(F.lit(100.0) * F.col("Customers") / F.sum("_rows").over(_whole()), 2).alias("Customer_Pct"),
    ).orderBy(F.desc("Customers"), "Cluster")


def category_distribution(
    labelled: DataFrame,
    category_col: str,
    categories: list[str],
    column_names: list[str] | None = None,
    key: str = "Cluster_Name",
) -> DataFrame:
    """Row-normalised crosstab with a fixed column order.

    Each cell is the number of the key's rows in that category over its rows with
    a non-null category (3 dp); a category never seen gives 0, and categories not
    listed still count in the denominator. A pivot with known values, written as
    conditional counts so that absent cells are 0 rather than null.
    """
    column_names = column_names or categories
    c = F.col(category_col)
    g = labelled.groupBy(key).agg(
        F.count(c).alias("_n"), *[F.count_if(c == F.lit(v)).alias(f"_c{i}") for i, v in enumerate(categories)]
    )
    cells = [
        F.coalesce(rnd(F.try_divide(F.col(f"_c{i}").cast("double"), F.col("_n").cast("double")), 3), F.lit(0.0)).alias(name)
        for i, name in enumerate(column_names)
    ]
    return g.select(key, *cells).orderBy(key)


def marital_distribution(labelled: DataFrame) -> DataFrame:
    return category_distribution(
        labelled, "Marital_Group", MARITAL_ORDER, ["Single", "Couple", "Previously_Married"]
    )


def education_distribution(labelled: DataFrame) -> DataFrame:
    return category_distribution(labelled, "Education_Group", EDUCATION_ORDER)


def cluster_counts(labelled: DataFrame) -> DataFrame:
    """Rows per segment name, in name order."""
    return (
        labelled.groupBy("Cluster_Name").agg(F.count(F.lit(1)).alias("Customers")).orderBy("Cluster_Name")
    )


def normalized_profile(labelled: DataFrame, features: list[str] = MODEL_FEATURES) -> DataFrame:
    """Segment means z-scored across segments (unweighted, sample deviation).

    Null when fewer than two segments have a mean or the deviation is 0.
    """
    means = labelled.groupBy("Cluster_Name").agg(*[F.avg(c).alias(c) for c in features])
    cols = []
    for c in features:
        m = F.col(c)
        sd = F.stddev_samp(m).over(_whole())
        cols.append(F.try_divide(m - F.avg(m).over(_whole()), F.when(sd != 0, sd)).alias(c))
    return means.select("Cluster_Name", *cols).orderBy("Cluster_Name")


def insight_reports(labelled: DataFrame, catalog: DataFrame, spark: SparkSession | None = None) -> dict[str, DataFrame]:
    """The named report tables of one labelled segmentation."""
    flagged = discount_flags(labelled)
    return {
        "personas": persona_table(catalog),
        "revenue_contribution": revenue_contribution(labelled),
        "rfm_summary": rfm_summary(labelled),
        "promo_roi": promo_roi(labelled),
        "channel_strategy": channel_strategy(labelled),
        "discount_risk": discount_risk(flagged),
        "clv_summary": clv_summary(clv_rows(labelled)),
        "cluster_summary": cluster_summary(labelled),
        "education_group_distribution": education_distribution(labelled),
        "marital_group_distribution": marital_distribution(labelled),
    }


def insights_document(tables: dict[str, DataFrame]) -> DataFrame:
    """All report tables as one JSON object: for each name an array with an object per row.

    Rows are sorted by their columns from the left, and nulls are written out. The
    reports have a few rows per segment, so the document stays small.
    """
    parts = None
    for name, table in tables.items():
        rows = F.to_json(F.sort_array(F.collect_list(F.struct("*"))), {"ignoreNullFields": "false"})
        part = table.agg(F.struct(F.lit(name).alias("name"), rows.alias("rows")).alias("part"))
        parts = part if parts is None else parts.unionByName(part)
    members = F.transform(F.sort_array(F.collect_list("part")), lambda p: F.concat(F.lit('"'), p["name"], F.lit('":'), p["rows"]))
    return parts.agg(F.concat(F.lit("{"), F.array_join(members, ","), F.lit("}")).alias("document"))


def upload_summary(scored: DataFrame) -> DataFrame:
    """What is wrong with each uploaded file, and which segments its customers fall into.

    `scored` has upload_name, the `errors` of each row and its prediction. Rows are
    counted by finding before files are put together, so a file of any size is cheap.
    """

    def finding(kind: str, field: Column | None = None, segment: bool = False) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"),
            (F.lit(None).cast("string") if field is None else field).alias("field"),
            (F.col("predicted_cluster") if segment else F.lit(None)).cast("int").alias("Cluster"),
            (F.col("predicted_cluster_name") if segment else F.lit(None)).cast("string").alias("Cluster_Name"),
        )

    invalid = F.filter(F.array(finding("invalid")), lambda _: F.size("errors") > 0)
    findings = F.concat(F.array(finding("segment", segment=True)), invalid, F.transform("errors", lambda e: finding("field", e)))
    counts = scored.select("upload_name", F.inline(findings)).groupBy("upload_name", "kind", "field", "Cluster", "Cluster_Name").agg(F.count("*").alias("rows"))

    def total(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    segment, known = F.col("kind") == "segment", F.col("Cluster").isNotNull()
    fields = F.array_sort(F.collect_list(F.when(F.col("kind") == "field", F.struct((-F.col("rows")).alias("order"), "field", "rows"))))
    return counts.groupBy("upload_name").agg(
        total(segment).alias("rows"),
        total(F.col("kind") == "invalid").alias("invalid_rows"),
        F.transform(fields, lambda f: F.struct(f["field"].alias("field"), f["rows"].alias("rows"))).alias("field_errors"),
        total(segment & ~known).alias("unscored_rows"),
        F.array_sort(F.collect_list(F.when(segment & known, F.struct("Cluster", "Cluster_Name", "rows")))).alias("segments"),
    )
