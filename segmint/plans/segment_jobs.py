"""Labelling customers with the saved segment model and the segment reports.

`labelled_customers` cleans, derives features, assigns every row to its
nearest saved centre and names it, writing the featured, clustered and named
snapshots; the reports aggregate the named snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from segmint.operators import reports
from segmint.operators.features import add_features
from segmint.operators.scoring import SegmentModel, model_from_tables
from segmint.plans.cleaning_jobs import cleaned_customers
from segmint.plans.feature_jobs import featured_customers
from segmint.schema import DEFAULT_AS_OF
from segmint.session import table_path
from segmint.sources.tables import read_table, write_and_reload, write_table


def saved_model(spark: SparkSession, tables_dir: str) -> SegmentModel:
    """The segment model held in the scaler, centroid and catalog tables."""
    return model_from_tables(
        read_table(spark, tables_dir, "model_scaler"),
        read_table(spark, tables_dir, "model_centroids"),
        read_table(spark, tables_dir, "segment_catalog"),
    )


def labelled_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featured rows with Cluster and Cluster_Name."""
    return saved_model(spark, tables_dir).label(featured_customers(spark, tables_dir))


def label_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled rows, also written as the named snapshot and, without names, as the clustered one."""
    labelled = write_and_reload(labelled_customers(spark, tables_dir), table_path(spark, "named", tables_dir))
    write_table(labelled.drop("Cluster_Name"), table_path(spark, "clustered", tables_dir))
    return labelled


def persona_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.persona_table(read_table(spark, tables_dir, "segment_catalog"))


def cluster_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cluster_share(labelled_customers(spark, tables_dir))


def cluster_profile_means_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cluster_profile_means(labelled_customers(spark, tables_dir))


def revenue_contribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revenue_contribution(labelled_customers(spark, tables_dir))


def rfm_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.rfm_summary(labelled_customers(spark, tables_dir))


def promo_roi_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.promo_roi(labelled_customers(spark, tables_dir))


def channel_strategy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.channel_strategy(labelled_customers(spark, tables_dir))


def discount_risk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Discount-risk share per segment; the per-row flags are written next to the labels."""
    flagged = reports.discount_flags(labelled_customers(spark, tables_dir))
    flagged = write_and_reload(flagged, table_path(spark, "discount_flags", tables_dir))
    return reports.discount_risk(flagged)


def clv_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean lifetime-value proxy per segment; the per-row values are written next to the labels."""
    rows = reports.clv_rows(labelled_customers(spark, tables_dir))
    rows = write_and_reload(rows, table_path(spark, "clv_rows", tables_dir))
    return reports.clv_summary(rows)


def cluster_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cluster_summary(labelled_customers(spark, tables_dir))


def marital_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.marital_distribution(labelled_customers(spark, tables_dir))


def education_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.education_distribution(labelled_customers(spark, tables_dir))


def cluster_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cluster_counts(labelled_customers(spark, tables_dir))


def normalized_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.normalized_profile(labelled_customers(spark, tables_dir))


def export_segmented_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The final customer table: cleaned fields, features, segment, discount flag and lifetime value of every row."""
    cleaned, _ = cleaned_customers(spark, tables_dir)
    labelled = saved_model(spark, tables_dir).label(add_features(cleaned, as_of=DEFAULT_AS_OF))
    final = reports.clv_rows(reports.discount_flags(labelled))
    return write_and_reload(final, table_path(spark, "segmented_customers", tables_dir))


def insights_document_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All segment reports in one JSON document, for dashboards that load a single file."""
    labelled = write_and_reload(labelled_customers(spark, tables_dir), table_path(spark, "named", tables_dir))
    return reports.insights_document(reports.insight_reports(labelled, read_table(spark, tables_dir, "segment_catalog")))
