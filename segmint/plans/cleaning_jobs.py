"""Jobs over the raw customer export: date parsing, lost IDs, imputation,
constant columns, repeats, capping, the full cleaning and its audit.

Each job takes a SparkSession and the folder holding the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.dates import parse_iso_timestamp
from segmint.operators import cleaning
from segmint.schema import CAPPED_COLUMNS
from segmint.session import table_path
from segmint.sources.tables import read_table, write_and_reload


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "marketing_customers")


def parse_datetime_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw enrolment text next to its parsed timestamp, one row per customer row."""
    return customers(spark, tables_dir).select(
        "ID", F.col("Dt_Customer").alias("Dt_Customer_Text"), parse_iso_timestamp("Dt_Customer").alias("Dt_Customer")
    )


def drop_corrupted_ids_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows without the lost-id marker 0 (null IDs stay)."""
    return cleaning.drop_corrupted_ids(customers(spark, tables_dir))


def _impute(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    raw = customers(spark, tables_dir).select("ID", "Income").persist()
    median = cleaning.fit_median(raw, "Income", exact=exact)
    filled = F.when(cleaning.missing_income("Income"), F.lit(median).cast("double")).otherwise(F.col("Income"))
    return raw.select("ID", F.col("Income").alias("Income_Raw"), filled.alias("Income"))


def impute_median_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or zero incomes replaced by the exact median of the others."""
    return _impute(spark, tables_dir, exact=True)


def impute_median_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As impute_median_job with an approximate median, one bounded aggregate."""
    return _impute(spark, tables_dir, exact=False)


def drop_constant_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of the columns holding a single value (null included) throughout."""
    names = cleaning.constant_columns(customers(spark, tables_dir))
    return spark.createDataFrame([(n,) for n in names], "column_name string")


def drop_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer rows with exact repeats kept once."""
    return cleaning.drop_duplicates(customers(spark, tables_dir))


def _cap(spark: SparkSession, tables_dir: str, exact: bool) -> DataFrame:
    raw = customers(spark, tables_dir).select("ID", *CAPPED_COLUMNS)
    raw = cleaning.nan_to_null_columns(raw.withColumns({c: F.col(c).cast("double") for c in CAPPED_COLUMNS}))
    raw = raw.persist()
    fences = cleaning.fit_iqr_fences(raw, CAPPED_COLUMNS, exact=exact)
    return cleaning.apply_fences(raw, fences).select("ID", *CAPPED_COLUMNS)


def iqr_cap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Income, spend and selected counts clipped to exact interquartile fences."""
    return _cap(spark, tables_dir, exact=True)


def iqr_cap_approx_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As iqr_cap_job with fences from approximate quartiles."""
    return _cap(spark, tables_dir, exact=False)


def cleaned_customers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, cleaning.CleaningModel]:
    """Clean the export and write the cleaned snapshot; returns the written copy."""
    run = cleaning.run_cleaning(customers(spark, tables_dir))
    snapshot = write_and_reload(run.cleaned, table_path(spark, "cleaned", tables_dir))
    run.unpersist()
    return snapshot, run.model


def clean_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned training rows (also written as the cleaned snapshot)."""
    return cleaned_customers(spark, tables_dir)[0]


def cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What cleaning did, one (metric, value) row per measure."""
    metrics = cleaning.cleaning_audit(customers(spark, tables_dir))
    return spark.createDataFrame(metrics, "metric string, value double")
