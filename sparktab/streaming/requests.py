"""Streaming jobs over the scoring-request log: de-duplication and hourly counts.

Both are stateful aggregations without a watermark, because late rows (even days late)
and redeliveries must still merge into their group: state lives in RocksDB under the
shared checkpoint folder, each micro-batch's updated groups are written idempotently, and
the result is the newest row per group. A restart resumes from the checkpoint with no row
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators.requests import validate
from sparktab.plans.requests import CHECKED_REQUESTS_SQL
from sparktab.sources.streams import (batch_writer, latest_per_key, run_to_end, stream_table,
                                      use_rocksdb_state)
from sparktab.sources.workspace import run_folder


def _run(agg: DataFrame, output_path: str, checkpoint_path: str) -> None:
    query = (agg.writeStream.outputMode("update")
                .foreachBatch(batch_writer(output_path))
                .option("checkpointLocation", checkpoint_path)
                .trigger(availableNow=True).start())
    run_to_end(query)


def dedup_job(spark: SparkSession, requests_path: str, output_path: str, checkpoint_path: str,
              max_files_per_trigger: int | None = None,
              allowed_lateness: str | None = None) -> None:
    """Merge every delivery of a request id into one row: first and last arrival and the
    number of deliveries; the request's own columns are shared by its deliveries.

    Deliveries of one request share ``sent_at``, so grouping by (request id, sent_at) is the
    same grouping with the event time in the key: with ``allowed_lateness`` requests sent
    longer ago than that behind the latest ``sent_at`` leave the state, and deliveries
    arriving after that are ignored. By default every redelivery still merges.
    """
    use_rocksdb_state(spark)
    s = stream_table(spark, requests_path, max_files_per_trigger)
    if allowed_lateness:
        s = s.withWatermark("sent_at", allowed_lateness)
    agg = s.groupBy("request_id", "sent_at").agg(
        F.min("model_name").alias("model_name"), F.min("model_stage").alias("model_stage"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"))
    _run(agg, output_path, checkpoint_path)


def deduplicated(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_per_key(spark, output_path, ["request_id"]).select(
        "request_id", "model_name", "model_stage", "sent_at", "first_received_at",
        "last_received_at", "deliveries")


def request_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct request id after streaming the whole request log."""
    out = run_folder(spark, "request-dedup")
    dedup_job(spark, f"{data_dir.rstrip('/')}/score_requests.parquet", f"{out}/output",
              f"{out}/checkpoint")
    return deduplicated(spark, f"{out}/output")


def hourly_counts_job(spark: SparkSession, requests_path: str, output_path: str,
                      checkpoint_path: str, max_files_per_trigger: int | None = None,
                      allowed_lateness: str | None = None) -> None:
    """Count requests per model and UTC hour of ``sent_at``, split into valid and rejected.

    By default every late row still counts, so the state keeps every hour. With
    ``allowed_lateness`` (e.g. '2 days') hours older than that behind the latest ``sent_at``
    are finalised and dropped from state, and rows later than that are ignored.
    """
    use_rocksdb_state(spark)
    s = validate(stream_table(spark, requests_path, max_files_per_trigger))
    if allowed_lateness:
        s = s.withWatermark("sent_at", allowed_lateness)
    agg = s.groupBy("model_name", F.window("sent_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("reason").isNull()).alias("valid"))
    _run(agg.select("model_name", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "requests", "valid",
                    (F.col("requests") - F.col("valid")).alias("rejected")),
         output_path, checkpoint_path)


def hourly_counts(spark: SparkSession, output_path: str) -> DataFrame:
    return latest_per_key(spark, output_path, ["model_name", "window_start"])


def request_counts_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly valid/rejected request counts per model after streaming the whole log."""
    out = run_folder(spark, "hourly-counts")
    hourly_counts_job(spark, f"{data_dir.rstrip('/')}/score_requests.parquet", f"{out}/output",
                      f"{out}/checkpoint")
    return hourly_counts(spark, f"{out}/output")


REQUEST_DEDUP_STREAM_SQL = """
SELECT request_id, min(model_name) AS model_name, min(model_stage) AS model_stage,
       min(sent_at) AS sent_at, min(received_at) AS first_received_at,
       max(received_at) AS last_received_at, COUNT(*) AS deliveries
FROM score_requests GROUP BY request_id
"""

REQUEST_COUNTS_HOURLY_SQL = """
WITH c AS (SELECT model_name, date_trunc('hour', sent_at) AS window_start, reason
           FROM ({checked}))
SELECT model_name, window_start, window_start + INTERVAL 1 HOUR AS window_end,
       COUNT(*) AS requests, COUNT(*) FILTER (WHERE reason IS NULL) AS valid,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected
FROM c GROUP BY model_name, window_start
""".format(checked=CHECKED_REQUESTS_SQL)
