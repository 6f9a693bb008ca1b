"""The segment model and nearest-centre scoring.

A model bundle is small by construction (k centres of d features, d scaler
rows, k names), so it travels inside the plan as literals: scoring is one
projection with no join and no shuffle, on batch and streaming frames.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.functions.columns import finite_or_zero, int_map, is_finite
from segmint.schema import DEFAULT_N_INIT, DEFAULT_SCALER, DEFAULT_SEED

# A model is inlined into query plans; these bounds keep that safe.
MAX_FEATURES = 1_000
MAX_CLUSTERS = 10_000


def nearest_index(dist2: list[Column]) -> Column:
    """Index of the smallest distance; ties go to the lowest index."""
    best = F.least(*dist2) if len(dist2) > 1 else dist2[0]
    out = F.lit(len(dist2) - 1)
    for j in range(len(dist2) - 2, -1, -1):
        out = F.when(dist2[j] <= best, F.lit(j)).otherwise(out)
    return out.cast("int")


def squared_distances(coords: list[Column], centroids: np.ndarray) -> list[Column]:
    """Squared Euclidean distance of the row to every centroid, as expressions."""
    out = []
    for c in centroids:
        terms = [(x - F.lit(float(v))) * (x - F.lit(float(v))) for x, v in zip(coords, c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        out.append(total)
    return out


@dataclass
class ScalerModel:
    """(value - center) / scale per feature, in model order."""

    features: list[str]
    centers: list[float]
    scales: list[float]
    name: str = DEFAULT_SCALER

    def scaled(self, cols: list[Column] | None = None) -> list[Column]:
        cols = cols if cols is not None else [F.col(f) for f in self.features]
        return [(c.cast("double") - F.lit(m)) / F.lit(s) for c, m, s in zip(cols, self.centers, self.scales)]

    def transform(self, df: DataFrame, prefix: str = "scaled_") -> DataFrame:
        """Add one scaled column per feature; works on batch and streaming frames."""
        return df.withColumns({f"{prefix}{f}": c for f, c in zip(self.features, self.scaled())})

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, f, float(c), float(s)) for i, (f, c, s) in enumerate(zip(self.features, self.centers, self.scales))]
        return spark.createDataFrame(rows, "Position int, Feature string, Center double, Scale double")

    @staticmethod
    def from_frame(df: DataFrame, name: str = DEFAULT_SCALER) -> "ScalerModel":
        n = df.count()
        if n > MAX_FEATURES:
            raise ValueError(f"scaler table has {n} rows; at most {MAX_FEATURES} features are supported")
        rows = df.orderBy("Position").collect()
        return ScalerModel(
            [r["Feature"] for r in rows], [float(r["Center"]) for r in rows], [float(r["Scale"]) for r in rows], name
        )


@dataclass
class SegmentModel:
    """Scaler, centres, segment names and fit metadata of a segmentation."""

    scaler: ScalerModel
    cluster_ids: list[int]
    centroids: np.ndarray
    names: dict[int, str] = field(default_factory=dict)
    k: int | None = None
    random_state: int = DEFAULT_SEED
    n_init: int = DEFAULT_N_INIT

    @property
    def features(self) -> list[str]:
        return self.scaler.features

    # --- scoring -----------------------------------------------------------------
    def with_cluster(
        self,
        df: DataFrame,
        cols: list[Column],
        out_col: str,
        valid: Column | None = None,
    ) -> DataFrame:
        """Add the id of the nearest centre for the given unscaled feature values.

        Scaled coordinates, then squared distances, then the argmin are separate
        projections, so each expression is computed once per row instead of
        being inlined into every distance and comparison.
        """
        n = len(self.features)
        k = len(self.cluster_ids)
        coords = {f"__s{i}": c for i, c in enumerate(self.scaler.scaled(cols))}
        if valid is not None:
            coords["__valid"] = valid
        staged = df.withColumns(coords)
        scaled = [F.col(f"__s{i}") for i in range(n)]
        staged = staged.withColumns(
            {f"__d{j}": e for j, e in enumerate(squared_distances(scaled, self.centroids))}
        )
        idx = nearest_index([F.col(f"__d{j}") for j in range(k)])
        ids = F.array(*[F.lit(int(c)) for c in self.cluster_ids])
        cluster = F.element_at(ids, idx + F.lit(1)).cast("int")
        if valid is not None:
            cluster = F.when(F.col("__valid"), cluster).cast("int")
        temp = [f"__s{i}" for i in range(n)] + [f"__d{j}" for j in range(k)]
        if valid is not None:
            temp.append("__valid")
        return staged.withColumn(out_col, cluster).drop(*temp)

    def name_of(self, cluster: Column, default: str | None) -> Column:
        looked_up = F.try_element_at(int_map(self.names), cluster)
        return looked_up if default is None else F.coalesce(looked_up, F.lit(default))

    def label(self, df: DataFrame, cluster_col: str = "Cluster", name_col: str = "Cluster_Name") -> DataFrame:
        """Label every row; null, NaN and infinite features count as 0 for this step only."""
        out = self.with_cluster(df, [finite_or_zero(f) for f in self.features], cluster_col)
        return out.withColumn(name_col, self.name_of(F.col(cluster_col), "Unknown"))

    def predict(
        self,
        df: DataFrame,
        cluster_col: str = "predicted_cluster",
        name_col: str = "predicted_cluster_name",
    ) -> DataFrame:
        """Predict rows as they are; a row with a null, NaN or infinite feature gets null predictions."""
        valid = F.lit(True)
        for f in self.features:
            valid = valid & is_finite(f)
        out = self.with_cluster(df, [F.col(f).cast("double") for f in self.features], cluster_col, valid)
        return out.withColumn(name_col, self.name_of(F.col(cluster_col), None))

    # --- tables ---------------------------------------------------------------------
    def centroid_frame(self, spark: SparkSession) -> DataFrame:
        cols = ", ".join(f"`{f}` double" for f in self.features)
        rows = [(int(c), *[float(v) for v in row]) for c, row in zip(self.cluster_ids, self.centroids)]
        return spark.createDataFrame(rows, f"Cluster int, {cols}")

    def names_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(sorted(self.names.items()), "Cluster int, Cluster_Name string")

    def metadata(self) -> dict:
        return {
            "k": int(self.k if self.k is not None else len(self.cluster_ids)),
            "scaler_name": self.scaler.name,
            "random_state": int(self.random_state),
            "n_init": int(self.n_init),
            "features": list(self.features),
            "cluster_names": {str(k): v for k, v in sorted(self.names.items())},
        }

    def describe(self, spark: SparkSession) -> DataFrame:
        """One row: k, scaler name, restarts, seed, feature order and segment names."""
        meta = self.metadata()
        return spark.createDataFrame(
            [
                (
                    meta["k"],
                    meta["scaler_name"],
                    meta["random_state"],
                    meta["n_init"],
                    meta["features"],
                    {int(k): v for k, v in meta["cluster_names"].items()},
                )
            ],
            "k int, scaler_name string, random_state int, n_init int, features array<string>, "
            "cluster_names map<int,string>",
        )

    # --- persistence ----------------------------------------------------------------
    def save(self, spark: SparkSession, path: str) -> None:
        """Write the bundle as four small tables under `path`, overwriting."""
        base = path.rstrip("/")
        self.scaler.to_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{base}/scaler")
        self.centroid_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{base}/centroids")
        self.names_frame(spark).coalesce(1).write.mode("overwrite").parquet(f"{base}/names")
        spark.createDataFrame([(json.dumps(self.metadata()),)], "metadata string").coalesce(1).write.mode(
            "overwrite"
        ).parquet(f"{base}/metadata")

    @staticmethod
    def load(spark: SparkSession, path: str) -> "SegmentModel":
        """Read a bundle written by `save`; needs nothing but the bundle folder."""
        base = path.rstrip("/")
        meta = json.loads(spark.read.parquet(f"{base}/metadata").first()["metadata"])
        scaler = ScalerModel.from_frame(spark.read.parquet(f"{base}/scaler"), meta["scaler_name"])
        model = SegmentModel.from_tables(
            scaler, spark.read.parquet(f"{base}/centroids"), spark.read.parquet(f"{base}/names")
        )
        model.k = meta["k"]
        model.random_state = meta["random_state"]
        model.n_init = meta["n_init"]
        return model

    @staticmethod
    def from_tables(
        scaler: ScalerModel,
        centroids: DataFrame,
        catalog: DataFrame | None = None,
        **meta,
    ) -> "SegmentModel":
        """Build a model from a scaler and centroid/catalog tables (bounded sizes are checked)."""
        n = centroids.count()
        if n > MAX_CLUSTERS:
            raise ValueError(f"{n} centroids; at most {MAX_CLUSTERS} are supported")
        rows = centroids.select("Cluster", *scaler.features).orderBy("Cluster").collect()
        ids = [int(r["Cluster"]) for r in rows]
        mat = np.array([[float(r[f]) for f in scaler.features] for r in rows], dtype=float).reshape(
            len(rows), len(scaler.features)
        )
        names: dict[int, str] = {}
        if catalog is not None:
            if catalog.count() > MAX_CLUSTERS:
                raise ValueError("segment catalog is larger than the supported number of clusters")
            names = {
                int(r["Cluster"]): r["Cluster_Name"]
                for r in catalog.select("Cluster", "Cluster_Name").collect()
                if r["Cluster"] is not None and r["Cluster_Name"] is not None and int(r["Cluster"]) in ids
            }
        return SegmentModel(scaler, ids, mat, names, k=len(ids), **meta)


def model_from_tables(scaler_df: DataFrame, centroids_df: DataFrame, catalog_df: DataFrame) -> SegmentModel:
    return SegmentModel.from_tables(ScalerModel.from_frame(scaler_df), centroids_df, catalog_df)
