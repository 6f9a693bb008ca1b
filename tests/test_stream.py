"""The request stream equals batch scoring, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import glob
import os

import pandas as pd
from compare import mismatch
from segmint.plans.segment_jobs import saved_model
from segmint.sources.tables import table_location
from segmint.streaming.score_requests import REQUEST_SCHEMA, run_request_stream, score_requests, stream_source_path


def test_stream_equals_batch_and_restarts_cleanly(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    model = saved_model(spark, tables)
    out, checkpoint = str(tmp_path / "results"), str(tmp_path / "checkpoint")
    source = stream_source_path(table_location(tables, "score_requests"))
    run_request_stream(spark, source, REQUEST_SCHEMA, model, out, checkpoint)
    assert glob.glob(f"{checkpoint}/state/**/*.changelog", recursive=True)
    assert "RocksDB" not in spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    first = spark.read.parquet(out).toPandas()
    run_request_stream(spark, source, REQUEST_SCHEMA, model, out, checkpoint)
    second = spark.read.parquet(out).toPandas()
    assert len(second) == len(first)
    requests = spark.read.parquet(table_location(tables, "score_requests"))
    assert len(first) == requests.select("request_id").distinct().count()
    batch = score_requests(requests.dropDuplicates(["request_id"]), model).toPandas()
    assert mismatch(first[batch.columns.tolist()], batch) is None


def test_late_files_and_redelivered_requests_give_one_row_each(spark, data_root, tmp_path):
    """Four files, newest first, with a stop after two and a copy of old rows in the last."""
    tables = os.path.join(data_root, "sf0.001")
    model = saved_model(spark, tables)
    requests = spark.read.parquet(table_location(tables, "score_requests")).dropDuplicates(["request_id"]).toPandas()
    requests = requests.sort_values("received_at", ascending=False)
    source, out, checkpoint = (str(tmp_path / name) for name in ("requests", "results", "checkpoint"))
    quarter = len(requests) // 4 + 1
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for i in range(4):
            part = requests.iloc[i * quarter : (i + 1) * quarter]
            if i == 3:
                part = pd.concat([part, requests.head(20)])
            spark.createDataFrame(part, REQUEST_SCHEMA).coalesce(1).write.mode("append").parquet(source)
            if i in (1, 3):
                run_request_stream(spark, source, REQUEST_SCHEMA, model, out, checkpoint, max_files_per_trigger=1)
        got = spark.read.parquet(out).toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(got["request_id"]) == sorted(requests["request_id"])
    assert dict(zip(got["request_id"], got["received_at"])) == dict(zip(requests["request_id"], requests["received_at"]))
