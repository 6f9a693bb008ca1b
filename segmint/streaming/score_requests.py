"""Scoring single-record requests as they arrive (Structured Streaming).

Requests are read as a file stream in arrival order. Each body is validated
against the rule set of its endpoint (raw records for `/predict-raw`,
engineered records otherwise) and scored with the model inlined as literals,
so the per-request work is one stateless projection. Every request id is
scored once, however late or often it arrives, so the ids seen are kept as state
on disk, without a time limit. Results are appended to a Parquet table; the checkpoint
makes a restart after a stop neither lose nor repeat rows.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators.features import inference_feature_columns
from segmint.operators.scoring import SegmentModel
from segmint.operators.validation import engineered_rules, errors_column, is_finite, raw_rules
from segmint.schema import ENGINEERED_FIELD_TYPES, RAW_FIELD_TYPES
from segmint.sources.json_records import is_json_object, json_text_schema, typed_fields
from segmint.streaming.state import disk_backed_state

RESULT_COLUMNS = [
    "request_id",
    "received_at",
    "mode",
    "accepted",
    "errors",
    "predicted_cluster",
    "predicted_cluster_name",
]


def score_requests(requests: DataFrame, model: SegmentModel, keep: tuple[str, ...] = ()) -> DataFrame:
    """Validate and score a batch or stream of requests (no de-duplication).

    `keep` names further request columns to return.

    Staged projections: parse the body once, type the fields of both record
    kinds, check the rules and build the scoring-time features, then assign
    the nearest centre once per row.
    """
    fields = {**RAW_FIELD_TYPES, **ENGINEERED_FIELD_TYPES}
    parsed = requests.select(
        "request_id",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.when(F.col("endpoint") == F.lit("/predict-raw"), F.lit("raw")).otherwise(F.lit("engineered")).alias("mode"),
        F.from_json(F.col("payload"), json_text_schema(fields)).alias("__j"),
        is_json_object("payload").alias("__obj"),
        *keep,
    )
    raw = typed_fields(F.col("__j"), F.col("__obj"), RAW_FIELD_TYPES)
    eng = typed_fields(F.col("__j"), F.col("__obj"), ENGINEERED_FIELD_TYPES)
    typed = parsed.select(
        "request_id",
        "received_at",
        "mode",
        "__obj",
        F.struct(*[v.alias(k) for k, v in raw.items()]).alias("raw"),
        F.struct(*[v.alias(k) for k, v in eng.items()]).alias("eng"),
        *keep,
    )
    raw_values = {k: F.col(f"raw.{k}") for k in RAW_FIELD_TYPES}
    eng_values = {k: F.col(f"eng.{k}") for k in ENGINEERED_FIELD_TYPES}
    errors: Column = (
        F.when(~F.col("__obj"), F.array(F.lit("payload")))
        .when(F.col("mode") == "raw", errors_column(raw_rules(), raw_values))
        .otherwise(errors_column(engineered_rules(), eng_values))
    )
    raw_feats = inference_feature_columns(prefix="raw.")
    checked = typed.select(
        "request_id",
        "received_at",
        "mode",
        errors.alias("errors"),
        F.struct(*[raw_feats[f].alias(f) for f in model.features]).alias("rf"),
        "eng",
        *keep,
    ).withColumn("accepted", F.size("errors") == 0)
    coords = [
        F.when(F.col("mode") == "raw", F.col(f"rf.{f}")).otherwise(F.col(f"eng.{f}")).cast("double")
        for f in model.features
    ]
    scored = model.with_cluster(checked, coords, "predicted_cluster", valid=reduce(and_, map(is_finite, coords), F.col("accepted")))
    scored = scored.withColumn("predicted_cluster_name", model.name_of(F.col("predicted_cluster"), None))
    return scored.select(*RESULT_COLUMNS, *keep)


def run_request_stream(
    spark: SparkSession,
    source_path: str,
    source_schema: str,
    model: SegmentModel,
    output_path: str,
    checkpoint_path: str,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every request available now, appending results to `output_path`."""
    reader = spark.readStream.schema(source_schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source_path)
    results = (
        score_requests(stream.dropDuplicates(["request_id"]), model)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
    )
    with disk_backed_state(spark):
        query = results.start(output_path)
    query.awaitTermination()


REQUEST_SCHEMA = (
    "request_id bigint, received_at timestamp_ntz, sent_at timestamp_ntz, client_id string, "
    "endpoint string, mode string, payload string"
)


def stream_source_path(location: str) -> str:
    """A file stream reads a folder or a glob; a table stored as one Parquet file
    is streamed through a glob that matches exactly that file."""
    head, _, name = location.rstrip("/").rpartition("/")
    if not name:
        return location
    return f"{head}/[{name[0]}]{name[1:]}"


def score_request_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request table through validation and scoring; returns the
    appended result table (one row per distinct request id).

    Each run has a checkpoint of its own, so a changed model or a replaced request
    file is scored afresh. To continue a stopped run, call `run_request_stream`
    with its checkpoint again.
    """
    from segmint.plans.segment_jobs import saved_model
    from segmint.session import table_path
    from segmint.sources.tables import table_location

    base = table_path(spark, "request_scores", tables_dir)
    run_request_stream(
        spark,
        stream_source_path(table_location(tables_dir, "score_requests")),
        REQUEST_SCHEMA,
        saved_model(spark, tables_dir),
        output_path=f"{base}/results",
        checkpoint_path=f"{base}/checkpoint",
    )
    return spark.read.parquet(f"{base}/results")
