"""Where streams keep what they have to remember."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DISK_BACKED_STATE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@contextmanager
def disk_backed_state(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, on the executors' disks instead of in their memory.

    Each batch adds only its changes to the checkpoint, so batches don't slow down as
    the state grows. The session's own settings hold again afterwards. A stream that
    continues from a checkpoint keeps the kind of state that it began with.
    """
    before = {name: spark.conf.get(name, None) for name in DISK_BACKED_STATE}
    for name, value in DISK_BACKED_STATE.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
