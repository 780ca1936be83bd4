"""Incremental ingestion of a landing folder: each newly landed CSV file is parsed once.

The folder is watched as a file stream of whole files (``binaryFile``); every micro-batch of
new files goes through the same parsing as the batch job and is written under its batch id
with overwrite, so a replayed batch replaces its own output. The checkpoint remembers which
files were taken, so a restart ingests only files that landed since.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.plans.landing import ingest_files
from sparktab.sources.streams import ANY_AGE, run_to_end, stream_table
from sparktab.sources.tables import table_path
from sparktab.sources.workspace import run_folder

LANDED_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def ingest_landing_stream_job(spark: SparkSession, landing_path: str, output_path: str,
                              checkpoint_path: str, max_files_per_trigger: int | None = None
                              ) -> None:
    """Parse every CSV file that landed under ``landing_path`` since the last run, whatever its
    age."""
    reader = (spark.readStream.format("binaryFile").schema(LANDED_SCHEMA).options(**ANY_AGE)
                   .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    ingest_stream(reader.load(landing_path), output_path, checkpoint_path)


def ingest_stream(files: DataFrame, output_path: str, checkpoint_path: str) -> None:
    """Parse every file of a stream of (path, content) that came since the last run."""
    out = output_path.rstrip("/")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            ingest_files(batch, f"{out}/passengers/batch_id={batch_id}",
                         f"{out}/quarantine/batch_id={batch_id}",
                         f"{out}/manifest/batch_id={batch_id}")
        finally:
            batch.unpersist()

    query = (files.writeStream.foreachBatch(each_batch)
                  .option("checkpointLocation", checkpoint_path)
                  .trigger(availableNow=True).start())
    run_to_end(query)


def landed_rows(spark: SparkSession, output_path: str) -> DataFrame:
    """All accepted rows ingested so far."""
    return spark.read.parquet(f"{output_path.rstrip('/')}/passengers").drop("batch_id")


def landed_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    """All rejected lines ingested so far."""
    return spark.read.parquet(f"{output_path.rstrip('/')}/quarantine").drop("batch_id")


def landed_manifest(spark: SparkSession, output_path: str) -> DataFrame:
    """Every ingested file with its size and md5; copies counted over all batches."""
    files = spark.read.parquet(f"{output_path.rstrip('/')}/manifest") \
        .select("path", "size", "md5")
    copies = files.groupBy("md5").agg(F.count(F.lit(1)).alias("copies"))
    return files.join(copies, "md5").select("path", "size", "md5", "copies")


def ingest_landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed passenger rows of the landed files, taken in as a stream."""
    out = run_folder(spark, "landing-stream")
    ingest_stream(stream_table(spark, table_path(data_dir, "raw_files")), out, f"{out}/checkpoint")
    return landed_rows(spark, out)
