"""Streaming sources and exactly-once sinks for Structured Streaming jobs.

A table is streamed from its Parquet file(s). Aggregating streams emit updated rows per
micro-batch; each batch is written under ``batch_id=<n>`` with overwrite, so a batch that is
replayed after a failure replaces its own output instead of duplicating it. The current
state of the result is the newest row per key across batches.
"""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Files count however old they are: by default those a week older than the newest are ignored.
ANY_AGE = {"maxFileAge": "36500d"}
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _is_local_file(path: str) -> bool:
    if path.startswith("file:"):
        return os.path.isfile(path[len("file:"):])
    return "://" not in path and os.path.isfile(path)


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None
                 ) -> DataFrame:
    """Stream the Parquet table at ``path``: a folder of part files, or (for local files) a
    single file, whose folder is then watched for that file name only."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_local_file(path):
        folder, name = posixpath.split(path.rstrip("/"))
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large streaming state in RocksDB (spills to local disk, checkpointed to the
    shared folder) unless the session already chose a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def batch_writer(path: str):
    """foreachBatch function writing each micro-batch idempotently under its batch id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")
    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest version of each key's row across all written micro-batches."""
    changes = spark.read.parquet(path)
    cols = [c for c in changes.columns if c != "batch_id"]
    newest = changes.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return changes.join(newest, [*keys, "batch_id"], "left_semi").select(*cols)


def run_to_end(query) -> None:
    """Block until an ``availableNow`` query has processed everything, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
