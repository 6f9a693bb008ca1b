"""Where jobs keep their intermediate and output tables.

Everything a job writes goes under one shared folder so that every executor of a
cluster can read it back. That folder is the session's `spark.checkpoint.dir`.
`segmint.output.dir` may name a different folder for output tables. Only a
local-mode session without a checkpoint folder gets a fresh temporary one;
a cluster session without it is an error, because a machine-local folder is
not visible to the other executors.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "segmint.output.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up if a local session lacks one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir() or current
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: a cluster needs a shared folder for "
            "checkpoints and written tables"
        )
    local = tempfile.mkdtemp(prefix="segmint-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def output_dir(spark: SparkSession) -> str:
    """Root folder for tables the jobs write (snapshots, predictions, models)."""
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/segmint-output"


def table_path(spark: SparkSession, name: str, source: str | None = None) -> str:
    """A fresh folder for table `name`; part of its name is keyed to the input `source`.

    No two calls share a folder, so a later job never replaces files that an earlier
    job's result still reads.
    """
    suffix = ""
    if source is not None:
        suffix = "-" + hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{output_dir(spark)}/{name}{suffix}/{uuid.uuid4().hex}"
