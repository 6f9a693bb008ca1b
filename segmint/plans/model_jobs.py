"""Model-fitting jobs: scalers and k-means on the featured customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators import evaluation, reports
from segmint.operators.cleaning import run_cleaning
from segmint.operators.comparison import compare_models, compare_segment_counts, fit_mixtures
from segmint.operators.features import add_features, filled_features
from segmint.operators.kmeans import KMeansFit, fit_kmeans
from segmint.operators.mixtures import mixture_labels
from segmint.operators.pca import fit_pca
from segmint.operators.scaling import fit_robust_scaler, fit_scaler, fit_standard_scaler
from segmint.operators.scoring import ScalerModel, SegmentModel
from segmint.plans import quality_jobs
from segmint.plans.feature_jobs import featured_customers
from segmint.schema import DEFAULT_AS_OF, DEFAULT_K, DEFAULT_N_INIT, DEFAULT_SEED, MODEL_FEATURES
from segmint.session import table_path
from segmint.sources.runs import OutputRun
from segmint.sources.tables import read_table, write_and_reload


def model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ID and the 13 gap-free model features of every featured row."""
    return filled_features(featured_customers(spark, tables_dir).select("ID", *MODEL_FEATURES))


def standard_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population mean and standard deviation of each model feature."""
    return fit_standard_scaler(model_inputs(spark, tables_dir), MODEL_FEATURES).to_frame(spark)


def robust_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and interquartile range of each model feature."""
    return fit_robust_scaler(model_inputs(spark, tables_dir), MODEL_FEATURES).to_frame(spark)


def scaled_inputs(inputs: DataFrame, scaler: ScalerModel) -> DataFrame:
    return inputs.select("ID", *[c.alias(f) for c, f in zip(scaler.scaled(), scaler.features)])


def fit_segments(
    inputs: DataFrame,
    scaler_name: str = "RobustScaler",
    k: int = DEFAULT_K,
    n_init: int = DEFAULT_N_INIT,
    seed: int = DEFAULT_SEED,
    max_iter: int = 300,
) -> tuple[ScalerModel, KMeansFit]:
    """Fit the scaler and k-means; clusters are numbered by ascending Monetary_RFM centre."""
    scaler = fit_scaler(inputs, MODEL_FEATURES, scaler_name)
    fit = fit_kmeans(
        scaled_inputs(inputs, scaler), MODEL_FEATURES, k=k, n_init=n_init, max_iter=max_iter, seed=seed,
        order_by=MODEL_FEATURES.index("Monetary_RFM"),
    )
    return scaler, fit


def kmeans_fit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four segments by k-means (best of ten seeded restarts) on robust-scaled
    features; the fitted scaler and centres are saved as a model bundle without segment names."""
    scaler, fit = fit_segments(model_inputs(spark, tables_dir))
    k = len(fit.sizes)
    SegmentModel(scaler, list(range(k)), fit.centroids, k=k).save(spark, table_path(spark, "trained_model", tables_dir))
    rows = [(j, [float(v) for v in fit.centroids[j]], fit.sizes[j], fit.within_ss[j]) for j in range(k)]
    return spark.createDataFrame(rows, "Cluster int, centroid array<double>, size bigint, within_ss double").orderBy(
        F.col("Cluster")
    )


def choose_segment_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and quality of segmentations with 2 to 10 segments, to choose their number before training."""
    points, _ = _scaled_training_points(spark, tables_dir)
    points = points.persist()
    try:
        return compare_segment_counts(points, MODEL_FEATURES, range(2, 11), DEFAULT_N_INIT, DEFAULT_SEED, MODEL_FEATURES.index("Monetary_RFM"))
    finally:
        points.unpersist()


def _scaled_training_points(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, ScalerModel]:
    inputs = model_inputs(spark, tables_dir)
    scaler = fit_robust_scaler(inputs, MODEL_FEATURES)
    return scaled_inputs(inputs, scaler), scaler


def hierarchical_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four clusters by bottom-up merging under ward, average and complete
    linkage, one row per (customer row, linkage)."""
    from segmint.operators.hierarchical import LINKAGES, hierarchical_labels

    points, _ = _scaled_training_points(spark, tables_dir)
    labelled = hierarchical_labels(points, MODEL_FEATURES, k=DEFAULT_K)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(link).alias("linkage"), F.col(link).alias("Cluster")) for link in LINKAGES])
    )
    return labelled.select("ID", stacked.alias("e")).select("ID", "e.linkage", "e.Cluster")


def gmm_clusters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Four-component Gaussian mixtures with full, tied and diagonal covariance;
    one row per (customer row, covariance type) with its most probable component.
    A covariance type that can't be fitted has no rows."""
    points, _ = _scaled_training_points(spark, tables_dir)
    points = write_and_reload(points, table_path(spark, "scaled_points", tables_dir))
    start = fit_kmeans(points, MODEL_FEATURES, k=DEFAULT_K, n_init=DEFAULT_N_INIT, seed=DEFAULT_SEED)
    out = spark.createDataFrame([], "ID bigint, covariance_type string, Component int")
    for covariance_type, fit in fit_mixtures(points, MODEL_FEATURES, DEFAULT_K, start).items():
        labelled = mixture_labels(points, MODEL_FEATURES, fit)
        out = out.unionByName(labelled.select("ID", F.lit(covariance_type).alias("covariance_type"), "Component"))
    return out


def compare_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K-means, hierarchical (three linkages) and Gaussian mixtures (three
    covariance types) on the same scaled points, scored by silhouette,
    Davies–Bouldin and Calinski–Harabasz, best silhouette first."""
    points, _ = _scaled_training_points(spark, tables_dir)
    points = write_and_reload(points, table_path(spark, "scaled_points", tables_dir))
    start = fit_kmeans(points, MODEL_FEATURES, k=DEFAULT_K, n_init=DEFAULT_N_INIT, seed=DEFAULT_SEED,
                       order_by=MODEL_FEATURES.index("Monetary_RFM"))
    return compare_models(points, MODEL_FEATURES, start, DEFAULT_N_INIT)


def train_segmentation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the segment model from raw rows and return the segment summary.

    Cleans, derives features, scales, fits four clusters, labels, evaluates, compares with
    other methods, reports and projects. The model and every table are published together
    as one run (see `segmint.sources.runs`); tables of customers carry their IDs.
    """
    run = OutputRun(spark, table_path(spark, "training_run", tables_dir))
    cleaning = run_cleaning(read_table(spark, tables_dir, "marketing_customers"))
    cleaned = run.save("cleaned", cleaning.cleaned)
    cleaning.unpersist()
    featured = run.save("featured", add_features(cleaned, as_of=DEFAULT_AS_OF))

    scaler, fit = fit_segments(filled_features(featured.select("ID", *MODEL_FEATURES)))
    catalog = read_table(spark, tables_dir, "segment_catalog")
    k = len(fit.sizes)
    names = {row.Cluster: row.Cluster_Name for row in catalog.filter(F.col("Cluster").between(0, k - 1)).limit(k).collect()}
    model = SegmentModel(scaler, list(range(k)), fit.centroids, names, k=k)
    model.save(spark, f"{run.folder}/model")
    customers = run.save("customers", reports.clv_rows(reports.discount_flags(model.label(featured))))

    points = run.save("scaled_points", quality_jobs.scaled_points(customers, model))
    stats = evaluation.cluster_stats(points, MODEL_FEATURES, "Cluster")
    silhouette = evaluation.silhouette_estimate(points, MODEL_FEATURES, "Cluster")
    indices = (silhouette.silhouette_mean, silhouette.negative_silhouette_pct, evaluation.davies_bouldin(stats), evaluation.calinski_harabasz(stats), silhouette.approximate)
    run.save("quality", spark.createDataFrame(
        [indices], "Silhouette_Score double, negative_silhouette_pct double, Davies_Bouldin_Index double, Calinski_Harabasz_Index double, Approximate boolean"
    ))
    run.save("model_comparison", compare_models(points, MODEL_FEATURES, fit, DEFAULT_N_INIT))

    tables = reports.insight_reports(customers, catalog) | {
        "cluster_counts": reports.cluster_counts(customers),
        "normalized_profile": reports.normalized_profile(customers),
    }
    pca = fit_pca(points, MODEL_FEATURES)
    tables |= {
        "pca_scores": quality_jobs.projected_points(points, pca),
        "pca_explained_variance": quality_jobs.explained_variance(spark, pca),
        "pca_loadings": quality_jobs.loadings(spark, pca),
        "pca_centroids": quality_jobs.projected_centroids(spark, model, pca),
    }
    written = {name: run.save(name, table) for name, table in tables.items()}
    run.publish()
    return written["cluster_summary"]
