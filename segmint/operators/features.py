"""Customer features: age, household, totals, tenure, campaigns, RFM, channel
ratios, spend and deal dependency, product variety, category groups and the
13-feature model vector.

Every feature is a column expression, so the whole set is one shuffle-free
projection fused by whole-stage code generation, for batch and streaming
frames alike.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.columns import (
    clip,
    count_positive,
    finite_or_zero,
    flag,
    nan_to_null,
    null_skipping_sum,
    recode,
    require_columns,
)
from segmint.functions.dates import parse_iso_timestamp, whole_days_until
from segmint.schema import (
    AGE_RANGE,
    CAMPAIGN_COLUMNS,
    CHANNEL_COLUMNS,
    DEFAULT_AS_OF,
    EDUCATION_DEFAULT,
    EDUCATION_GROUPS,
    MARITAL_DEFAULT,
    MARITAL_GROUPS,
    MODEL_FEATURES,
    SPEND_COLUMNS,
)


def _num(c: str) -> Column:
    """A numeric input with NaN read as null."""
    return nan_to_null(F.col(c))


def age(year_birth: str = "Year_Birth", as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    """Age in the year of `as_of`, clipped to a plausible range; null stays null."""
    return clip(F.lit(as_of.year) - _num(year_birth), *AGE_RANGE).cast("bigint")


def total_children() -> Column:
    return (_num("Kidhome") + _num("Teenhome")).cast("bigint")


def total_spend(cols: list[str] = SPEND_COLUMNS) -> Column:
    return null_skipping_sum([_num(c) for c in cols]).cast("double")


def total_purchases(cols: list[str] = CHANNEL_COLUMNS) -> Column:
    return null_skipping_sum([_num(c) for c in cols])


def total_campaigns(cols: list[str] = CAMPAIGN_COLUMNS) -> Column:
    return null_skipping_sum([_num(c) for c in cols]).cast("bigint")


def ieee_divide(numerator: Column, denominator: Column) -> Column:
    """Floating division with IEEE results for a zero denominator (±inf, NaN),
    as pandas gives, instead of the ANSI error."""
    num = numerator.cast("double")
    den = denominator.cast("double")
    by_zero = (
        F.when(num > 0, F.lit(float("inf")))
        .when(num < 0, F.lit(float("-inf")))
        .when(num == 0, F.lit(float("nan")))
    )
    return F.when(den == 0, by_zero).otherwise(F.try_divide(num, den))


def per_purchase(numerator: Column, purchases: Column) -> Column:
    """numerator / (purchases + 1); the +1 keeps a customer without purchases defined."""
    return ieee_divide(numerator, purchases + F.lit(1))


def product_variety(cols: list[str] = SPEND_COLUMNS) -> Column:
    return count_positive([_num(c) for c in cols])


def marital_group(col: str = "Marital_Status") -> Column:
    return recode(col, MARITAL_GROUPS, MARITAL_DEFAULT)


def education_group(col: str = "Education") -> Column:
    return recode(col, EDUCATION_GROUPS, EDUCATION_DEFAULT)


def tenure(enrolled: Column, as_of: dt.datetime = DEFAULT_AS_OF) -> Column:
    return whole_days_until(enrolled, as_of)


def enrolment_timestamp(df: DataFrame, col: str = "Dt_Customer") -> Column:
    """The enrolment date as a timestamp: parsed when the column is text."""
    if dict(df.dtypes)[col] == "string":
        return parse_iso_timestamp(col)
    return F.col(col)


def add_features(
    df: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    dt_col: str = "Dt_Customer",
    with_groups: bool = True,
) -> DataFrame:
    """Append the derived customer features to every row.

    Sums over spend, channel and campaign columns treat nulls as 0; every other
    formula propagates nulls. Ratios divide by purchases + 1.
    """
    needed = ["Year_Birth", "Kidhome", "Teenhome", "Recency", "NumDealsPurchases", dt_col]
    needed += SPEND_COLUMNS + CHANNEL_COLUMNS + CAMPAIGN_COLUMNS
    if with_groups:
        needed += ["Marital_Status", "Education"]
    require_columns(df.columns, needed, "add_features")
    purchases = total_purchases()
    spend = total_spend()
    campaigns = total_campaigns()
    cols: dict[str, Column] = {
        "Age": age(as_of=as_of),
        "Total_Children": total_children(),
        "Has_Children": flag(total_children() > 0),
        "Total_Spend": spend,
        "Total_Purchases": purchases,
        "Customer_Tenure": tenure(enrolment_timestamp(df, dt_col), as_of),
        "Total_Campaign_Accepted": campaigns,
        "Promo_Responsive": flag(campaigns > 0),
        "Recency_RFM": _num("Recency").cast("bigint"),
        "Frequency_RFM": purchases,
        "Monetary_RFM": spend,
        "Web_Purchase_Ratio": per_purchase(_num("NumWebPurchases"), purchases),
        "Store_Purchase_Ratio": per_purchase(_num("NumStorePurchases"), purchases),
        "Catalog_Purchase_Ratio": per_purchase(_num("NumCatalogPurchases"), purchases),
        "Avg_Spend_Per_Purchase": per_purchase(spend, purchases),
        "Deal_Dependency": per_purchase(_num("NumDealsPurchases"), purchases),
        "Product_Variety": product_variety(),
    }
    if with_groups:
        cols["Marital_Group"] = marital_group()
        cols["Education_Group"] = education_group()
    return df.withColumns(cols)


FEATURED_COLUMNS = [
    "ID",
    "Income",
    "Age",
    "Total_Children",
    "Has_Children",
    "Total_Spend",
    "Total_Purchases",
    "Customer_Tenure",
    "Total_Campaign_Accepted",
    "Promo_Responsive",
    "Recency_RFM",
    "Frequency_RFM",
    "Monetary_RFM",
    "Web_Purchase_Ratio",
    "Store_Purchase_Ratio",
    "Catalog_Purchase_Ratio",
    "Avg_Spend_Per_Purchase",
    "Deal_Dependency",
    "Product_Variety",
    "Marital_Group",
    "Education_Group",
]


def engineer_customer_features(cleaned: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Featured snapshot of cleaned rows: ID, Income and the derived features."""
    return add_features(cleaned, as_of=as_of).select(*FEATURED_COLUMNS)


def inference_feature_columns(
    prefix: str = "",
    campaigns: list[str] = CAMPAIGN_COLUMNS,
    as_of: dt.datetime = DEFAULT_AS_OF,
    date_is_text: bool = True,
) -> dict[str, Column]:
    """The 13 scoring-time feature expressions over raw fields named `prefix + field`.

    `prefix` lets the fields live in a struct column (e.g. "raw.").
    """

    def num(c: str) -> Column:
        return nan_to_null(F.col(prefix + c))

    spend = null_skipping_sum([num(c) for c in SPEND_COLUMNS]).cast("double")
    purchases = null_skipping_sum([num(c) for c in CHANNEL_COLUMNS]).cast("bigint")
    if campaigns:
        promo = flag(null_skipping_sum([num(c) for c in campaigns]) > 0)
    else:
        promo = F.lit(0).cast("int")
    enrolled = parse_iso_timestamp(prefix + "Dt_Customer") if date_is_text else F.col(prefix + "Dt_Customer")
    return {
        "Income": num("Income").cast("double"),
        "Age": clip(F.lit(as_of.year) - num("Year_Birth"), *AGE_RANGE).cast("bigint"),
        "Total_Children": (num("Kidhome") + num("Teenhome")).cast("bigint"),
        "Recency_RFM": num("Recency").cast("bigint"),
        "Frequency_RFM": purchases,
        "Monetary_RFM": spend,
        "Avg_Spend_Per_Purchase": per_purchase(spend, purchases),
        "Customer_Tenure": tenure(enrolled, as_of),
        "Web_Purchase_Ratio": per_purchase(num("NumWebPurchases"), purchases),
        "Store_Purchase_Ratio": per_purchase(num("NumStorePurchases"), purchases),
        "Promo_Responsive": promo,
        "Deal_Dependency": per_purchase(num("NumDealsPurchases"), purchases),
        "Product_Variety": count_positive([num(c) for c in SPEND_COLUMNS]),
    }


def inference_features(
    raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, keep: list[str] | None = None
) -> DataFrame:
    """The 13 model features from raw scoring rows, exactly as scoring builds them.

    No imputing, capping or zero fill. Campaign flags are optional: those present
    are summed skipping nulls; with none present Promo_Responsive is 0.
    """
    require_columns(
        raw.columns,
        ["Income", "Year_Birth", "Kidhome", "Teenhome", "Recency", "Dt_Customer", "NumDealsPurchases"]
        + SPEND_COLUMNS
        + CHANNEL_COLUMNS,
        "inference_features",
    )
    present_campaigns = [c for c in CAMPAIGN_COLUMNS if c in raw.columns]
    feats = inference_feature_columns(
        campaigns=present_campaigns, as_of=as_of, date_is_text=dict(raw.dtypes)["Dt_Customer"] == "string"
    )
    keep = keep or []
    return raw.select(*[F.col(c) for c in keep], *[v.alias(k) for k, v in feats.items()])


def feature_vector(features: list[str] = MODEL_FEATURES) -> Column:
    """The model features as array<double> in model order; null, NaN and ±inf → 0."""
    return F.array(*[finite_or_zero(c) for c in features])


def filled_features(df: DataFrame, features: list[str] = MODEL_FEATURES, prefix: str = "") -> DataFrame:
    """Add one gap-free double column per model feature (null, NaN, ±inf → 0)."""
    return df.withColumns({f"{prefix}{c}": finite_or_zero(c) for c in features})
