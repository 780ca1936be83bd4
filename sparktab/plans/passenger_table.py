"""The labelled training table, kept current by the files that land, with every past state.

Rows of labelled files are added to a store and never replaced. Which row of a passenger counts is
decided by the rows themselves when the table is read: the one of the latest file, then of the
greatest path, then the last line. So files can be merged in any order, again, or after a stop, and
the table is the same; and as older rows stay, so does the table of any earlier time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators.landing import PASSENGER_FIELDS, checked_lines
from sparktab.operators.prefix import running_aggregates
from sparktab.sources.tables import table
from sparktab.sources.workspace import materialize, run_folder

KEY, LABEL, TIME = "PassengerId", "Survived", "modificationTime"
FIELDS = [name for name, _ in PASSENGER_FIELDS]
STORED = ", ".join(f"{name} {kind}" for name, kind in PASSENGER_FIELDS) \
    + f", path string, line_number int, {TIME} timestamp"


def merge_files(files: DataFrame, store_path: str) -> None:
    """Merge landed files (path, modificationTime, content) into the store.

    Only accepted lines with an id count, of files whose header names the label. Of the lines that
    one file has for a passenger only the last can ever count, so only that one is stored.
    """
    lines = checked_lines(files, labelled=F.array_contains("header", LABEL),
                          modificationTime=F.col(TIME))
    rows = lines.where(F.col("reason").isNull() & F.col("labelled") & F.col(KEY).isNotNull())
    _counting(rows, F.col("line_number"), KEY, "path", TIME).write.mode("append").parquet(store_path)


def _counting(rows: DataFrame, order: Column, *keys: str) -> DataFrame:
    """Of the rows that share ``keys`` the last by ``order``, kept whole."""
    whole = F.struct(*FIELDS, "path", "line_number", TIME)
    return rows.groupBy(*[F.col(k).alias(f"_{k}") for k in keys]).agg(
        F.max_by(whole, order).alias("row")).select("row.*")


def current_passengers(spark: SparkSession, store_path: str, at: dt.datetime | None = None
                       ) -> DataFrame:
    """One row a passenger: the table as it is, or as it was given the files up to ``at``."""
    rows = spark.read.schema(STORED).parquet(store_path)
    if at is not None:
        rows = rows.where(F.col(TIME) <= F.lit(at))
    return _counting(rows, F.struct(TIME, "path", "line_number"), KEY).select(*FIELDS, "path", TIME)


def passenger_history(spark: SparkSession, store_path: str) -> DataFrame:
    """Every state of every passenger, valid from ``valid_from`` up to, not including, ``valid_to``
    (NULL for the last). A row that changes nothing is no new state."""
    rows = spark.read.schema(STORED).parquet(store_path)
    time = F.unix_micros(TIME).alias("time")
    states = materialize(_counting(rows, F.struct("path", "line_number"), KEY, TIME).select(
        KEY, time, F.struct(time, F.struct(*FIELDS).alias("state")).alias("timed")))
    # the greatest earlier (time, state) is the state before
    changed = running_aggregates(states, [KEY], ["time"], {"before": ("max", "timed")}).where(
        ~F.col("timed.state").eqNullSafe(F.col("before.state"))).select(
        KEY, "timed.state", (-F.col("time")).alias("back"))
    # read backwards, the greatest earlier negative time is when the next state begins
    ended = running_aggregates(materialize(changed), [KEY], ["back"], {"next": ("max", "back")})
    return ended.select("state.*", F.timestamp_micros(-F.col("back")).alias("valid_from"),
                        F.timestamp_micros(-F.col("next")).alias("valid_to"))


def _merged(spark: SparkSession, data_dir: str) -> str:
    store = f"{run_folder(spark, 'passenger-table')}/rows"
    merge_files(table(spark, data_dir, "raw_files"), store)
    return store


def merge_landed_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training table after merging all landed files."""
    return current_passengers(spark, _merged(spark, data_dir))


def training_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All states that the training table went through with the landed files."""
    return passenger_history(spark, _merged(spark, data_dir))
