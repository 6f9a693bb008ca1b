"""Rule-based validation of scoring records.

A rule set maps each field to a predicate. A record's `errors` is the sorted
list of fields whose value is missing or breaks its predicate; the check is a
single projection, so it runs the same on batch uploads and on streams, and a
split into valid and rejected rows is two filters of one cached frame.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segmint.functions.columns import is_finite
from segmint.functions.dates import is_iso_request_date
from segmint.schema import CAMPAIGN_COLUMNS, ENGINEERED_FIELD_TYPES, SPEND_COLUMNS

Rule = Callable[[Column], Column]


def _non_negative(x: Column) -> Column:
    return is_finite(x) & (x.cast("double") >= 0)


def _non_negative_number(x: Column) -> Column:
    # Money accepts +infinity as a number >= 0; NaN and null fail.
    d = x.cast("double")
    return d.isNotNull() & ~F.isnan(d) & (d >= 0)


def _between(lo: float, hi: float) -> Rule:
    return lambda x: is_finite(x) & (x.cast("double") >= lo) & (x.cast("double") <= hi)


def _at_most(hi: float) -> Rule:
    return lambda x: _non_negative(x) & (x.cast("double") <= hi)


def _flag(x: Column) -> Column:
    return is_finite(x) & x.cast("double").isin(0.0, 1.0)


def raw_rules(birth_years: tuple[int, int] = (1900, 2026)) -> dict[str, Rule]:
    """Rules for a raw customer record; every field is required."""
    rules: dict[str, Rule] = {"Income": _non_negative_number}
    rules.update({c: _non_negative_number for c in SPEND_COLUMNS})
    rules["Year_Birth"] = _between(*birth_years)
    for c in [
        "Kidhome",
        "Teenhome",
        "Recency",
        "NumWebPurchases",
        "NumCatalogPurchases",
        "NumStorePurchases",
        "NumDealsPurchases",
        "NumWebVisitsMonth",
    ]:
        rules[c] = _non_negative
    rules.update({c: _flag for c in CAMPAIGN_COLUMNS})
    rules["Dt_Customer"] = is_iso_request_date
    return rules


def engineered_rules(max_age: float = 120) -> dict[str, Rule]:
    """Rules for an engineered record: all features finite and >= 0, with upper
    bounds on age, the two channel ratios and the promotion flag."""
    rules: dict[str, Rule] = {c: _non_negative for c in ENGINEERED_FIELD_TYPES}
    rules["Age"] = _at_most(max_age)
    rules["Web_Purchase_Ratio"] = _at_most(1)
    rules["Store_Purchase_Ratio"] = _at_most(1)
    rules["Promo_Responsive"] = _at_most(1)
    return rules


def errors_column(rules: Mapping[str, Rule], values: Mapping[str, Column] | None = None) -> Column:
    """Sorted names of the fields that are missing or break their rule."""
    checks = []
    for name in sorted(rules):
        x = values[name] if values is not None else F.col(name)
        ok = F.coalesce(rules[name](x), F.lit(False))
        checks.append(F.when(~ok, F.lit(name)))
    return F.array_compact(F.array(*checks))


def validate(df: DataFrame, rules: Mapping[str, Rule], key: list[str] | None = None) -> DataFrame:
    """Add `valid` and `errors` to every row (or only to the key columns)."""
    errs = errors_column(rules)
    cols = [F.col(c) for c in key] if key is not None else [F.col("*")]
    return df.select(*cols, (F.size(errs) == 0).alias("valid"), errs.alias("errors"))


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (without the check columns) and rejected rows with their errors."""
    valid = checked.where(F.col("valid")).drop("valid", "errors")
    rejected = checked.where(~F.col("valid")).drop("valid")
    return valid, rejected
