"""The run log and registry tables of training and evaluation jobs, stored as Parquet.

Both are append-only. A change to a row is appended as a newer revision of its key, and readers
take the newest revision of each key, so nothing that was written is ever replaced: a job that
stops half-way loses no row, and a rerun converges to the same table.

Compaction writes the newest revisions into a folder of their own, which no reader looks into. A mark
then names that folder and the parts of the log that it replaces. The mark is one file, so it appears
in one step, and readers see the same rows before and after it, whether or not replaced parts are
still stored. Rows appended meanwhile are in parts that the mark does not name, so none is lost.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = (
    "run_id string, model_name string, run_name string, algorithm string, sweep_id bigint, "
    "candidate_order int, status string, start_time timestamp, end_time timestamp, "
    "val_auc double, val_f1 double, test_auc double, test_f1 double, n_predictions bigint, "
    "model_path string"
)

VERSIONS_SCHEMA = (
    "model_name string, version int, run_id string, current_stage string, "
    "created_at timestamp, source string"
)

RUN_KEY, VERSION_KEY = ("run_id",), ("model_name", "version")

COMPACTED = "_compacted"
# a compaction is marked twice: when it begins, without replaced parts, and when it counts
MARK_SCHEMA = "folder string, replaced array<string>"


def conform(df: DataFrame, schema: str) -> DataFrame:
    """Select ``schema``'s columns in order, typed, with NULL for the ones ``df`` lacks."""
    out = []
    for field in [f.strip() for f in schema.split(",")]:
        name, dtype = field.split(" ", 1)
        col = F.col(name) if name in df.columns else F.lit(None)
        out.append(col.cast(dtype).alias(name))
    return df.select(*out)


def read_or_empty(spark: SparkSession, path: str | list[str], schema: str,
                  source: str = "parquet") -> DataFrame:
    """The rows at ``path``, or none when the path does not exist yet; any other trouble with
    the path is an error."""
    try:
        return spark.read.schema(schema).format(source).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _parts(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """What to read of the log at ``path``, and what of it no longer counts: parts that a compaction
    replaced, and folders of compactions that were stopped."""
    path = path.rstrip("/")
    # parts first: one that is replaced and removed from here on is then named by a mark
    stored = [file.rsplit("/", 1)[1] for file in
              read_or_empty(spark, path, "revision bigint").inputFiles()]
    if stored == [path.rsplit("/", 1)[-1]]:     # a table in one file
        return [path], []
    marks = read_or_empty(spark, f"{path}/{COMPACTED}/marks", MARK_SCHEMA, "json").collect()
    if not marks:
        return [path], []
    replaced = {part for mark in marks for part in mark.replaced or ()}
    counting = {mark.folder for mark in marks if mark.replaced is not None} - replaced
    folders = {mark.folder for mark in marks}
    full = lambda parts: [f"{path}/{part}" for part in sorted(parts)]
    return (full(counting | set(stored) - replaced),
            full(folders - counting | replaced & set(stored)))


def _newest(spark: SparkSession, parts: list[str], schema: str, key: tuple[str, ...]) -> DataFrame:
    """The newest revision of every key in ``parts``, with its number. Rows written without one are
    the oldest; of rows with equal numbers the greatest counts, wherever they are stored."""
    rows = read_or_empty(spark, parts, f"{schema}, revision bigint")
    revision = F.coalesce("revision", F.lit(0)).alias("revision")
    newest = F.max(F.struct(revision, *[c for c in rows.columns if c != "revision"]))
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(newest.alias("row")) \
        .select("row.*")


def read_log(spark: SparkSession, path: str, schema: str, key: tuple[str, ...]) -> DataFrame:
    """The newest revision of every key at ``path``."""
    return _newest(spark, _parts(spark, path)[0], schema, key).drop("revision")


def compact_log(spark: SparkSession, path: str, schema: str, key: tuple[str, ...]) -> list[str]:
    """Store the newest revision of every key of the log at ``path`` once, in place of all others.

    Returns the files and folders that no longer count. They are left to the owner of the log, who
    can remove them once readers that began before the compaction are done. A run after a stop
    completes the work and returns what the stopped one left; a compacted log stays as it is. One
    compaction of a log runs at a time.
    """
    parts, _ = _parts(spark, path)
    path = path.rstrip("/")
    if len(parts) == 1 and parts[0].startswith(f"{path}/{COMPACTED}/"):
        return _parts(spark, path)[1]
    if parts == [path]:
        parts = [f"{path}/{file.rsplit('/', 1)[1]}" for file in
                 read_or_empty(spark, path, "revision bigint").inputFiles()]
    if parts:
        folder = f"{COMPACTED}/{uuid.uuid4().hex}"
        _mark(spark, path, folder, None)
        _newest(spark, parts, schema, key).write.parquet(f"{path}/{folder}")
        outdated = [*parts, *_parts(spark, path)[1]]
        _mark(spark, path, folder, [part.removeprefix(f"{path}/") for part in outdated
                                    if part != f"{path}/{folder}"])
    return _parts(spark, path)[1]


def _mark(spark: SparkSession, path: str, folder: str, replaced: list[str] | None) -> None:
    spark.createDataFrame([(folder, replaced)], MARK_SCHEMA).coalesce(1) \
        .write.mode("append").json(f"{path}/{COMPACTED}/marks")


def append_rows(df: DataFrame, path: str, schema: str, revision: int | None = None) -> None:
    """Append records to the table at ``path``, by default as the newest revision."""
    conform(df, schema).withColumn("revision", F.lit(revision or time.time_ns()).cast("bigint")) \
        .write.mode("append").parquet(path)


def upsert(spark: SparkSession, path: str, updates: DataFrame, touched: str, schema: str,
           key: tuple[str, ...], merge) -> DataFrame:
    """Merge ``updates`` into the table at ``path``; return the rows written.

    ``merge(current, updates)`` returns the new rows for those whose ``touched`` column occurs in
    ``updates``; all other rows stay as they are.
    """
    current = read_log(spark, path, schema, key).join(
        updates.select(touched).distinct(), touched, "left_semi")
    revision = time.time_ns()
    append_rows(merge(current, updates), path, schema, revision)
    return read_or_empty(spark, path, f"{schema}, revision bigint") \
        .where(F.col("revision") == revision).drop("revision")
