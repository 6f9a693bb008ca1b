"""Feature jobs: single features on raw rows, the featured snapshot of cleaned
rows, the model vector and the scoring-time features of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import drift
from segmint.operators import features as feat
from segmint.plans.cleaning_jobs import cleaned_customers, customers
from segmint.schema import DEFAULT_AS_OF, MODEL_FEATURES
from segmint.session import table_path
from segmint.sources.tables import read_table, write_and_reload


def _raw_featured(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.add_features(customers(spark, tables_dir), as_of=DEFAULT_AS_OF)


def feature_age_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select("ID", "Year_Birth", "Age")


def feature_household_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select("ID", "Kidhome", "Teenhome", "Total_Children", "Has_Children")


def feature_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select("ID", "Total_Spend", F.col("Total_Purchases").cast("bigint"))


def feature_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select("ID", "Dt_Customer", "Customer_Tenure")


def feature_campaigns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select("ID", "Total_Campaign_Accepted", "Promo_Responsive")


def feature_rfm_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select(
        "ID", "Recency_RFM", F.col("Frequency_RFM").cast("bigint"), "Monetary_RFM"
    )


def feature_channel_ratios_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select(
        "ID", "Web_Purchase_Ratio", "Store_Purchase_Ratio", "Catalog_Purchase_Ratio"
    )


def feature_spend_and_deals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select("ID", "Avg_Spend_Per_Purchase", "Deal_Dependency")


def feature_product_variety_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _raw_featured(spark, tables_dir).select("ID", "Product_Variety")


def marital_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers(spark, tables_dir).select(
        "ID", "Marital_Status", feat.marital_group().alias("Marital_Group")
    )


def education_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers(spark, tables_dir).select("ID", "Education", feat.education_group().alias("Education_Group"))


def featured_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned customer rows with their derived features."""
    cleaned, _ = cleaned_customers(spark, tables_dir)
    return feat.engineer_customer_features(cleaned, as_of=DEFAULT_AS_OF)


def engineer_customer_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The featured rows, also written as the featured snapshot."""
    return write_and_reload(featured_customers(spark, tables_dir), table_path(spark, "featured", tables_dir))


def feature_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the gap-free 13-feature vector of every featured row."""
    return featured_customers(spark, tables_dir).select("ID", feat.feature_vector(MODEL_FEATURES).alias("features"))


def inference_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 13 scoring-time features of every uploaded row, with no cleaning."""
    uploads = read_table(spark, tables_dir, "scoring_uploads")
    return feat.inference_features(uploads, as_of=DEFAULT_AS_OF, keep=["row_id"])


def feature_drift_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the model features of uploads have moved from the training customers', to tell when to retrain."""
    counts = drift.value_counts(featured_customers(spark, tables_dir), inference_features_job(spark, tables_dir), MODEL_FEATURES)
    counts = write_and_reload(counts, table_path(spark, "feature_value_counts", tables_dir))
    return drift.feature_drift(counts, MODEL_FEATURES)
