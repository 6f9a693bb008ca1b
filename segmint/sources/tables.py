"""Reading and writing the customer tables.

Tables are Parquet files or folders named after the table inside one folder.
Reads go through `spark.read.parquet`, so column pruning and filter push-down
reach the scan; writes overwrite, as snapshots and predictions are replaced
whole on every run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_location(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, e.g. `marketing_customers`."""
    return spark.read.parquet(table_location(tables_dir, name))


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write `df` to `path`, replacing what was there. CSV gets a header row."""
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt}")


def write_and_reload(df: DataFrame, path: str) -> DataFrame:
    """Write a snapshot and continue from the written copy.

    The reloaded frame has a one-step lineage, so later iterative work never
    recomputes the snapshot, and a lost executor costs a re-read, not a
    re-run of everything upstream.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
