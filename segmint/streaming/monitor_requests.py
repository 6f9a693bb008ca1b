"""Hourly counts of scoring requests and rejections per client, kept up to date as requests arrive.

Every batch writes the new counts of the hours and clients that it touched into a
folder named after the batch. A batch repeated after a failure replaces its own folder,
and the newest counts of each hour and client hold, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmint.operators.scoring import SegmentModel
from segmint.plans.segment_jobs import saved_model
from segmint.session import table_path
from segmint.sources.tables import table_location
from segmint.streaming.score_requests import REQUEST_SCHEMA, score_requests, stream_source_path
from segmint.streaming.state import disk_backed_state

COUNTS = ["requests", "rejected", "raw_requests"]
COUNTS_SCHEMA = "hour timestamp_ntz, client_id string, requests bigint, rejected bigint, raw_requests bigint, batch bigint"


def hourly_counts(requests: DataFrame, model: SegmentModel) -> DataFrame:
    """Counts per clock hour and client of a batch or stream; a redelivered request counts once, however late."""
    scored = score_requests(requests.dropDuplicates(["request_id"]), model, keep=("client_id",))
    # date_trunc would go through the session's time zone, which lacks an hour a year.
    hour = F.concat(F.substring(F.col("received_at").cast("string"), 1, 13), F.lit(":00:00")).cast("timestamp_ntz")
    return scored.groupBy(hour.alias("hour"), "client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(~F.col("accepted")).alias("rejected"),
        F.count_if(F.col("mode") == "raw").alias("raw_requests"),
    )


def run_request_monitor(
    spark: SparkSession, source_path: str, model: SegmentModel, output_path: str, checkpoint_path: str, max_files_per_trigger: int = 1000
) -> None:
    """Bring the counts in `output_path` up to date with every request available now."""
    requests = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path)

    def write(counts: DataFrame, batch: int) -> None:
        counts.write.mode("overwrite").parquet(f"{output_path}/batch={batch}")

    updates = (
        hourly_counts(requests, model)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .foreachBatch(write)
    )
    with disk_backed_state(spark):
        query = updates.start()
    query.awaitTermination()


def current_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest counts of every hour and client."""
    written = spark.read.schema(COUNTS_SCHEMA).parquet(output_path)
    newest = written.groupBy("hour", "client_id").agg(F.max_by(F.struct(*COUNTS), "batch").alias("counts"))
    return newest.select("hour", "client_id", "counts.*")


def request_monitor_stream_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the request table into hourly counts per client and return them."""
    base = table_path(spark, "request_counts", tables_dir)
    source = stream_source_path(table_location(tables_dir, "score_requests"))
    run_request_monitor(spark, source, saved_model(spark, tables_dir), f"{base}/counts", f"{base}/checkpoint")
    return current_counts(spark, f"{base}/counts")
