"""Drift of model features against NumPy, and request counts in any order of arrival."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from segmint.operators.drift import feature_drift, value_counts
from segmint.plans.segment_jobs import saved_model
from segmint.sources.tables import read_table
from segmint.streaming.monitor_requests import current_counts, run_request_monitor
from segmint.streaming.score_requests import REQUEST_SCHEMA, score_requests


def test_drift_equals_numpy(spark):
    rng = np.random.default_rng(1)
    old = pd.DataFrame({"a": rng.normal(size=3001), "b": rng.integers(0, 4, 3001).astype(float), "c": np.nan, "d": 1.0})
    new = pd.DataFrame({"a": rng.normal(0.3, size=1500), "b": rng.integers(1, 4, 1500).astype(float), "c": 2.0, "d": 1.0})
    old.loc[:5, "a"], new.loc[:7, "a"] = np.inf, -np.inf
    columns = [*old.columns, "e"]
    frames = [spark.createDataFrame(df.assign(e=np.nan)) for df in (old, new)]
    got = feature_drift(value_counts(*frames, columns), columns).toPandas().set_index("Feature")
    for c in "abd":
        x, y = (np.sort(df[c][np.isfinite(df[c])]) for df in (old, new))
        every = np.union1d(x, y)
        gap = np.abs(np.searchsorted(x, every, "right") / len(x) - np.searchsorted(y, every, "right") / len(y)).max()
        assert np.allclose(got.loc[c].astype(float), [len(x), len(y), np.median(x), np.median(y), gap])
    assert got.loc["c", ["training_rows", "upload_rows", "upload_median"]].tolist() == [0, 1500, 2.0]
    assert got.loc[["c", "e"], "drift"].isna().all() and got.loc["e", "upload_rows"] == 0


def test_request_counts_survive_restarts_and_redelivery(spark, data_root, tmp_path):
    """Three files, newest first, with a stop after the first and a copy of old rows in the last."""
    tables = os.path.join(data_root, "sf0.001")
    model = saved_model(spark, tables)
    requests = read_table(spark, tables, "score_requests").dropDuplicates(["request_id"])
    rows = requests.toPandas().sort_values("received_at", ascending=False)
    source, out, checkpoint = (str(tmp_path / name) for name in ("requests", "counts", "checkpoint"))
    third = len(rows) // 3 + 1
    for i in range(3):
        part = pd.concat([rows.iloc[i * third : (i + 1) * third], rows.head(20 if i == 2 else 0)])
        spark.createDataFrame(part, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        if i != 1:
            run_request_monitor(spark, source, model, out, checkpoint, max_files_per_trigger=1)
    scored = score_requests(requests, model, keep=("client_id",)).toPandas()
    scored["hour"] = scored["received_at"].dt.floor("h")
    scored = scored.assign(requests=1, rejected=~scored["accepted"], raw_requests=scored["mode"] == "raw")
    expected = scored.groupby(["hour", "client_id"])[["requests", "rejected", "raw_requests"]].sum()
    got = current_counts(spark, out).toPandas().set_index(["hour", "client_id"]).sort_index()
    assert len(got) == len(expected) and (got == expected.astype("int64")).all(axis=None)
