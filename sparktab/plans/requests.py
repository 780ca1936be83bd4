"""Batch validation of the scoring-request log: typed valid rows and the quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators.requests import rejected_requests, valid_requests
from sparktab.sources.tables import table
from sparktab.sources.workspace import run_folder


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid scoring request as a typed nine-feature row with its request columns."""
    return valid_requests(table(spark, data_dir, "score_requests"))


QUARANTINE_SCHEMA = "request_id bigint, received_at timestamp, reason string, body string"


def quarantine_job(spark: SparkSession, requests_path: str, quarantine_path: str) -> DataFrame:
    """Write every invalid request of the log at ``requests_path`` with its reason to the
    quarantine table at ``quarantine_path`` (overwritten); return the table as written."""
    rejected_requests(spark.read.parquet(requests_path)) \
        .write.mode("overwrite").parquet(quarantine_path)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)


def quarantine_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every invalid scoring request with the reason it was set aside, from the quarantine
    table the job writes."""
    return quarantine_job(spark, f"{data_dir.rstrip('/')}/score_requests.parquet",
                          f"{run_folder(spark, 'quarantine')}/requests")


# arrival delay classes (upper bounds in seconds, exclusive) and their labels
LAG_CLASSES = ((60, "under 1 minute"), (3600, "1 minute to 1 hour"),
               (86400, "1 hour to 1 day"), (None, "1 day or more"))


def arrival_lag(requests: DataFrame) -> DataFrame:
    """Per model and delay class (received_at - sent_at): request rows and the largest
    delay in seconds. One partial+final aggregate."""
    lag = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / F.lit(1e6)
    cls = None
    for bound, label in LAG_CLASSES:
        cond = lag < F.lit(bound) if bound is not None else F.lit(True)
        cls = F.when(cond, F.lit(label)) if cls is None else cls.when(cond, F.lit(label))
    return requests.groupBy("model_name", cls.alias("delay")).agg(
        F.count(F.lit(1)).alias("requests"), F.max(lag).alias("max_delay_seconds"))


def request_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late scoring requests reach the service, per model: this sets how long streaming
    state must be kept when late requests still have to count."""
    return arrival_lag(table(spark, data_dir, "score_requests"))


REQUEST_ARRIVAL_LAG_SQL = """
WITH l AS (SELECT model_name,
                  (epoch_us(received_at) - epoch_us(sent_at)) / 1e6 AS lag
           FROM score_requests)
SELECT model_name,
       CASE WHEN lag < 60 THEN 'under 1 minute' WHEN lag < 3600 THEN '1 minute to 1 hour'
            WHEN lag < 86400 THEN '1 hour to 1 day' ELSE '1 day or more' END AS delay,
       COUNT(*) AS requests, max(lag) AS max_delay_seconds
FROM l GROUP BY 1, 2
"""


# Reference SQL (DuckDB): validation written with DuckDB's JSON functions.

_INT_FIELDS = ("Pclass", "Sex", "SibSp", "Parch", "Embarked", "FamilySize", "IsAlone")
_ALL_FIELDS = ("Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked", "FamilySize",
               "IsAlone")

_MISSING = " OR ".join(
    f"json_type(body, '$.{f}') IS NULL OR json_type(body, '$.{f}') = 'NULL'" for f in _ALL_FIELDS)
_BAD_TYPE = " OR ".join(
    [f"json_type(body, '$.{f}') NOT IN ('BIGINT', 'UBIGINT') OR "
     f"TRY_CAST(json_extract_string(body, '$.{f}') AS INTEGER) IS NULL" for f in _INT_FIELDS]
    + [f"json_type(body, '$.{f}') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
       for f in ("Age", "Fare")])

CHECKED_REQUESTS_SQL = f"""
SELECT *, CASE
  WHEN body IS NULL OR NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'unparsable'
  WHEN {_MISSING} THEN 'missing'
  WHEN {_BAD_TYPE} THEN 'type' END AS reason
FROM score_requests
"""

PARSE_REQUESTS_SQL = f"""
SELECT request_id, model_name, model_stage, sent_at, received_at,
       {", ".join(f"CAST(json_extract_string(body, '$.{f}') AS "
                  f"{'DOUBLE' if f in ('Age', 'Fare') else 'INTEGER'}) AS {f}"
                  for f in _ALL_FIELDS)}
FROM ({CHECKED_REQUESTS_SQL}) WHERE reason IS NULL
"""

QUARANTINE_REQUESTS_SQL = f"""
SELECT request_id, received_at, reason, body FROM ({CHECKED_REQUESTS_SQL})
WHERE reason IS NOT NULL
"""
