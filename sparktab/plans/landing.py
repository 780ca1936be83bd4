"""Ingestion of landed raw CSV files: typed rows, a quarantine of bad lines, a manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparktab.operators import landing
from sparktab.sources.tables import table
from sparktab.sources.workspace import materialize, run_folder


def read_landing(spark: SparkSession, landing_path: str) -> DataFrame:
    """Every file under ``landing_path`` as (path, modificationTime, length, content)."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True)
                 .option("pathGlobFilter", "*.csv").load(landing_path))


def folder_manifest(spark: SparkSession, landing_path: str) -> DataFrame:
    """Path, size, md5 and copies of every CSV file under ``landing_path``."""
    return landing.manifest(read_landing(spark, landing_path))


def ingest_files(files: DataFrame, accepted_path: str, quarantine_path: str,
                 manifest_path: str) -> None:
    """Write the accepted rows, the rejected lines with path, line number and reason, and
    the file manifest, each as a Parquet table (overwritten)."""
    # parse once; the accepted rows and the quarantine both read the written copy
    checked = materialize(landing.checked_lines(files))
    landing.accepted_rows(checked).write.mode("overwrite").parquet(accepted_path)
    landing.rejected_lines(checked).write.mode("overwrite").parquet(quarantine_path)
    landing.manifest(files).write.mode("overwrite").parquet(manifest_path)


def ingest_landing_job(spark: SparkSession, landing_path: str, output_path: str) -> DataFrame:
    """The ingestion job for a landing folder; returns the accepted rows as written."""
    ingest_files(read_landing(spark, landing_path), f"{output_path}/passengers",
                 f"{output_path}/quarantine", f"{output_path}/manifest")
    return spark.read.parquet(f"{output_path}/passengers")


def _ingest_table(spark: SparkSession, data_dir: str) -> str:
    out = run_folder(spark, "landing")
    ingest_files(table(spark, data_dir, "raw_files"), f"{out}/passengers", f"{out}/quarantine",
                 f"{out}/manifest")
    return out


def ingest_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed passenger rows of every accepted line of the landed files."""
    return spark.read.parquet(f"{_ingest_table(spark, data_dir)}/passengers")


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected line of the landed files with its reason."""
    return spark.read.parquet(f"{_ingest_table(spark, data_dir)}/quarantine")


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, size, md5 and number of identical copies of every landed file."""
    return landing.manifest(table(spark, data_dir, "raw_files"))


FILE_MANIFEST_SQL = """
WITH f AS (SELECT path, CAST(octet_length(content) AS BIGINT) AS size, md5(content) AS md5
           FROM raw_files)
SELECT path, size, md5, COUNT(*) OVER (PARTITION BY md5) AS copies FROM f
"""
