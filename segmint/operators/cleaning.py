"""Training-data cleaning: dates, lost IDs, income imputation, constant
columns, repeated rows and interquartile capping.

Statistics (median, quartiles, constant-column checks) are fitted with one
aggregate per step and applied as literals, so every applying step is a
shuffle-free projection and the same fitted values can clean new data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from segmint.functions.columns import clip, nan_to_null
from segmint.functions.dates import parse_iso_timestamp
from segmint.operators.quantiles import quantiles
from segmint.schema import CAPPED_COLUMNS, CLEAN_COLUMNS


def parse_datetime(df: DataFrame, col: str = "Dt_Customer", out_col: str | None = None) -> DataFrame:
    """Parse an ISO date/time text column into timestamp_ntz; unreadable → null."""
    if col not in df.columns:
        raise KeyError(f"parse_datetime: missing column {col}")
    return df.withColumn(out_col or col, parse_iso_timestamp(col))


def drop_corrupted_ids(df: DataFrame, id_col: str = "ID", marker: int = 0) -> DataFrame:
    """Drop rows whose ID is the lost-id marker; null IDs stay."""
    if id_col not in df.columns:
        return df
    return df.where(~F.col(id_col).eqNullSafe(F.lit(marker)))


def double_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]


def nan_to_null_columns(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """NaN → NULL in the given (default: all floating) columns."""
    cols = double_columns(df) if cols is None else cols
    if not cols:
        return df
    return df.withColumns({c: nan_to_null(c) for c in cols})


def missing_income(col: str = "Income"):
    """Null, NaN and 0 incomes are missing."""
    x = F.col(col)
    return x.isNull() | F.isnan(x) | (x == F.lit(0.0))


def fit_median(df: DataFrame, col: str = "Income", exact: bool = True) -> float | None:
    """Median of the non-missing values of `col` (null, NaN and 0 are missing)."""
    present = df.select(F.when(~missing_income(col), F.col(col)).alias(col))
    return quantiles(present, [col], [0.5], exact=exact)[col][0]


def impute_median(df: DataFrame, median: float | None, col: str = "Income") -> DataFrame:
    """Missing (null, NaN, 0) values take `median`; negatives stay."""
    if col not in df.columns:
        return df
    x = F.col(col).cast("double")
    filled = F.when(missing_income(col), F.lit(median).cast("double")).otherwise(x)
    return df.withColumn(col, filled)


def constant_columns(df: DataFrame) -> list[str]:
    """Columns holding exactly one distinct value, null counting as a value.

    One aggregate computes count, min and max of every column: a column is
    constant when the table has rows and it is either all null or non-null
    everywhere with min = max. NaN counts as null. An empty table has none.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = nan_to_null(c)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    n = row["__n"]
    out = []
    if n == 0:
        return out
    for i, f in enumerate(df.schema.fields):
        cnt = row[f"n{i}"]
        if cnt == 0 or (cnt == n and row[f"lo{i}"] == row[f"hi{i}"]):
            out.append(f.name)
    return out


def drop_constant_columns(df: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, list[str]]:
    """Drop constant columns, except those listed in `keep`."""
    keep_set = set(keep or [])
    found = [c for c in constant_columns(df) if c not in keep_set]
    return df.drop(*found), found


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Keep one copy of rows equal in every column (null equals null, NaN equals NaN)."""
    return df.dropDuplicates()


def fit_iqr_fences(
    df: DataFrame, cols: list[str] = CAPPED_COLUMNS, exact: bool = True, factor: float = 1.5
) -> dict[str, tuple[float, float] | None]:
    """Interquartile fences [Q1 - 1.5 IQR, Q3 + 1.5 IQR] of every present column."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return {}
    qs = quantiles(df, present, [0.25, 0.75], exact=exact)
    fences: dict[str, tuple[float, float] | None] = {}
    for c in present:
        q1, q3 = qs[c]
        if q1 is None:
            fences[c] = None
            continue
        iqr = q3 - q1
        fences[c] = (q1 - factor * iqr, q3 + factor * iqr)
    return fences


def apply_fences(df: DataFrame, fences: dict[str, tuple[float, float] | None]) -> DataFrame:
    """Clip each fenced column to its fences as a double; nulls stay null."""
    updates = {}
    for c, f in fences.items():
        if c not in df.columns:
            continue
        x = nan_to_null(F.col(c).cast("double"))
        updates[c] = x if f is None else clip(x, f[0], f[1])
    return df.withColumns(updates) if updates else df


@dataclass
class CleaningModel:
    """Statistics fitted on training rows, reusable on scoring rows."""

    income_median: float | None
    fences: dict[str, tuple[float, float] | None]

    def apply(self, df: DataFrame) -> DataFrame:
        """Impute income and clip to the training fences (no row is removed)."""
        out = impute_median(df, self.income_median) if "Income" in df.columns else df
        return apply_fences(out, self.fences)


@dataclass
class CleaningRun:
    """The cleaned rows, the fitted statistics and the persisted intermediates."""

    cleaned: DataFrame
    model: CleaningModel
    kept: DataFrame
    deduped: DataFrame

    def unpersist(self) -> None:
        self.kept.unpersist()
        self.deduped.unpersist()


def run_cleaning(raw: DataFrame, exact: bool = True, id_col: str = "ID") -> CleaningRun:
    """Clean raw training rows, in order: parse dates, drop lost IDs, impute
    income, keep the modelling columns, drop repeats, cap outliers.

    The rows left after dropping lost IDs, and the de-duplicated rows, are
    persisted while their statistics are fitted, so each is computed once.
    """
    # Only the modelling columns are read, so free text never enters the cache or the shuffle.
    parsed = parse_datetime(raw.select(*CLEAN_COLUMNS), "Dt_Customer")
    kept = nan_to_null_columns(drop_corrupted_ids(parsed, id_col)).persist()
    median = fit_median(kept, "Income", exact=exact)
    imputed = impute_median(kept, median).select(*CLEAN_COLUMNS)
    deduped = drop_duplicates(imputed).persist()
    fences = fit_iqr_fences(deduped, CAPPED_COLUMNS, exact=exact)
    cleaned = apply_fences(deduped, fences).select(*CLEAN_COLUMNS)
    return CleaningRun(cleaned, CleaningModel(income_median=median, fences=fences), kept, deduped)


def clean_customers(raw: DataFrame, exact: bool = True, id_col: str = "ID") -> tuple[DataFrame, CleaningModel]:
    """Cleaned training rows and the statistics fitted on them."""
    run = run_cleaning(raw, exact=exact, id_col=id_col)
    return run.cleaned, run.model


def cleaning_audit(raw: DataFrame, exact: bool = True) -> list[tuple[str, float | None]]:
    """Clean `raw` and measure what each step did, as (metric, value) pairs."""
    run = run_cleaning(raw, exact=exact)
    model = run.model
    read = raw.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("ID").eqNullSafe(F.lit(0))).alias("id_zero"),
    ).first()
    kept = run.kept.agg(
        F.count(F.lit(1)).alias("n"), F.count_if(missing_income("Income")).alias("imputed")
    ).first()
    changed = F.lit(0)
    for c, f in model.fences.items():
        if f is None:
            continue
        x = F.col(c).cast("double")
        changed = changed + F.when(x.isNotNull() & ((x < F.lit(f[0])) | (x > F.lit(f[1]))), 1).otherwise(0)
    out = run.deduped.agg(F.count(F.lit(1)).alias("n"), F.sum(changed).alias("capped")).first()
    n_constant = len(constant_columns(raw))
    run.unpersist()
    return [
        ("rows_read", float(read["rows_read"])),
        ("rows_dropped_id_zero", float(read["id_zero"])),
        ("incomes_imputed", float(kept["imputed"])),
        ("income_median", model.income_median),
        ("constant_columns", float(n_constant)),
        ("rows_dropped_repeat", float(kept["n"] - out["n"])),
        ("values_capped", float(out["capped"] or 0)),
        ("rows_out", float(out["n"])),
        ("columns_out", float(len(CLEAN_COLUMNS))),
    ]
