"""Daily drift monitor as a stream: per UTC send date, feature and bin, the number of valid
requests, kept as streaming state; the PSI against the training rows is computed from
those counts whenever it is read.

Bins come from the training rows (a table of one row per feature, written once before the
stream starts). There is no watermark: a request that arrives days late still counts for
the date it was sent, and the state holds one row per (date, feature, bin).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators import drift
from sparktab.operators.features import featurize
from sparktab.operators.requests import valid_requests
from sparktab.plans.drift import utc_day
from sparktab.sources.streams import (batch_writer, latest_per_key, run_to_end, stream_table,
                                      use_rocksdb_state)
from sparktab.sources.tables import table
from sparktab.sources.workspace import materialize, run_folder
from sparktab.spec import PASSENGERS


def daily_counts_job(spark: SparkSession, requests_path: str, base: DataFrame,
                     output_path: str, checkpoint_path: str, spec=PASSENGERS,
                     max_files_per_trigger: int | None = None,
                     allowed_lateness: str | None = None) -> None:
    """Stream the request log and keep per-day bin counts of the nine request features.

    Days are one-day event-time windows of ``sent_at`` (aligned to UTC midnight). By default
    every late row still counts; with ``allowed_lateness`` days older than that behind the
    latest ``sent_at`` are finalised and leave the state, and later rows are ignored.
    """
    use_rocksdb_state(spark)
    ranges = materialize(drift.base_ranges(drift.long_values(base, spec.features)))
    served = valid_requests(stream_table(spark, requests_path, max_files_per_trigger))
    if allowed_lateness:
        served = served.withWatermark("sent_at", allowed_lateness)
    values = served.select(F.window("sent_at", "1 day").alias("w"), *spec.features)
    binned = drift.bin_values(drift.long_values(values, spec.features, ("w",)), ranges,
                              spec.categorical)
    counts = drift.bin_counts(binned, ("w",), "cn") \
        .select(utc_day("w.start").alias("day"), "feature", "bin", "cn")
    query = (counts.writeStream.outputMode("update").foreachBatch(batch_writer(output_path))
                   .option("checkpointLocation", checkpoint_path)
                   .trigger(availableNow=True).start())
    run_to_end(query)


def daily_drift(spark: SparkSession, base: DataFrame, counts_path: str, spec=PASSENGERS
                ) -> DataFrame:
    """PSI per day and feature from the streamed counts and the training rows."""
    b = drift.long_values(base, spec.features)
    bc = materialize(drift.bin_counts(drift.bin_values(b, drift.base_ranges(b), spec.categorical), (),
                                      "cb"))
    nc = latest_per_key(spark, counts_path, ["day", "feature", "bin"])
    out = drift.psi_from_counts(bc, nc, ("day",))
    return out.select("day", "feature", F.col("rows").alias("requests"), "statistic", "drifted")


def daily_serving_drift_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole request log through the daily monitor; return the drift table."""
    out = run_folder(spark, "daily-drift")
    base = featurize(table(spark, data_dir, "passengers"), PASSENGERS, keep_label=False)
    daily_counts_job(spark, f"{data_dir.rstrip('/')}/score_requests.parquet", base,
                     f"{out}/counts", f"{out}/checkpoint")
    return daily_drift(spark, base, f"{out}/counts")
