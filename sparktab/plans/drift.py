"""Drift monitoring: training rows against new passengers and against served requests."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators import drift
from sparktab.operators.asof import DAY_MICROS
from sparktab.operators.features import featurize
from sparktab.operators.landing import accepted_rows, checked_lines
from sparktab.operators.requests import valid_requests
from sparktab.sources.tables import table
from sparktab.sources.workspace import run_folder
from sparktab.spec import PASSENGERS, FeatureSpec


def _base(spark: SparkSession, data_dir: str) -> DataFrame:
    return featurize(table(spark, data_dir, "passengers"), PASSENGERS, keep_label=False)


def _served(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_requests(table(spark, data_dir, "score_requests"))


def detect_drift(base: DataFrame, new: DataFrame, features=PASSENGERS.features,
                 categorical=PASSENGERS.categorical) -> DataFrame:
    """PSI and KS per feature between two featurized samples; drifted when above 0.1."""
    counts = drift.value_counts(base, new, features)
    p = drift.psi_of_values(counts, categorical).select(
        "feature", F.lit("psi").alias("method"), "statistic", "drifted")
    k = drift.ks_of_values(counts).select(
        "feature", F.lit("ks").alias("method"), "statistic", "drifted")
    return p.unionByName(k)


def detect_passenger_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the passengers to score against the training passengers."""
    new = featurize(table(spark, data_dir, "passengers_new"), PASSENGERS, keep_label=False)
    return detect_drift(_base(spark, data_dir), new)


def serving_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per feature between training rows and the features of valid requests."""
    return drift.psi(_base(spark, data_dir), _served(spark, data_dir), PASSENGERS.features,
                     PASSENGERS.categorical).select("feature", "statistic", "drifted")


def serving_drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """KS statistic per feature between training rows and the features of valid requests."""
    return drift.ks(_base(spark, data_dir), _served(spark, data_dir), PASSENGERS.features) \
        .select("feature", "statistic", "drifted")


def save_profile(base: DataFrame, path: str, features=PASSENGERS.features) -> None:
    """Write the drift profile of featurized training rows."""
    drift.profile(base, features).write.mode("overwrite").parquet(path)


def check_files(files: DataFrame, profile: DataFrame, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """Drift of every landed file's accepted rows from a saved profile, before the file is used."""
    rows = accepted_rows(checked_lines(files))
    featurized = featurize(rows, replace(spec, id_col="path"), keep_label=False)
    return drift.drift_from_profile(profile, featurized, spec.features, ("path",), spec.categorical)


def landed_file_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of every landed file from the saved profile of the training passengers."""
    path = f"{run_folder(spark, 'drift-profile')}/passengers"
    save_profile(_base(spark, data_dir), path)
    return check_files(table(spark, data_dir, "raw_files"), spark.read.parquet(path))


def utc_day(col: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(col)) / F.lit(DAY_MICROS)).cast("int"))


def daily_serving_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """PSI per UTC send date and feature between training rows and that day's requests."""
    served = _served(spark, data_dir).withColumn("day", utc_day("sent_at"))
    out = drift.psi(_base(spark, data_dir), served, PASSENGERS.features, PASSENGERS.categorical,
                    by=("day",))
    return out.select("day", "feature", F.col("rows").alias("requests"), "statistic", "drifted")


# Reference SQL (DuckDB) for the queries above.

_FEATURES = PASSENGERS.features
_CATEGORICAL = PASSENGERS.categorical


def _long_sql(source: str, extra: str = "") -> str:
    return " UNION ALL ".join(
        f"SELECT {extra}'{f}' AS feature, CAST({f} AS DOUBLE) AS value FROM ({source})"
        for f in _FEATURES)


def _psi_sql(base: str, new: str, by: str = "") -> str:
    cats = ", ".join(f"'{c}'" for c in _CATEGORICAL)
    sel_by = f"{by}, " if by else ""
    grid = (f"(SELECT DISTINCT {by}, feature FROM nb_) k JOIN bc USING (feature)" if by
            else "bc")
    on = f"{by}, feature, bin" if by else "feature, bin"
    return f"""
WITH b AS ({_long_sql(base)}), n AS ({_long_sql(new, sel_by)}),
r AS (SELECT feature, min(value) AS mn, max(value) AS mx FROM b GROUP BY feature),
bb AS (SELECT b.feature, CASE WHEN b.feature IN ({cats}) THEN value WHEN mx = mn THEN 0
          ELSE least(greatest(floor((value - mn) / ((mx - mn) / 10)), 0), 9) END AS bin
       FROM b JOIN r USING (feature)),
nb_ AS (SELECT {sel_by}n.feature, CASE WHEN n.feature IN ({cats}) THEN value WHEN mx = mn THEN 0
          ELSE least(greatest(floor((value - mn) / ((mx - mn) / 10)), 0), 9) END AS bin
        FROM n JOIN r USING (feature)),
bc AS (SELECT feature, bin, COUNT(*) AS cb FROM bb GROUP BY feature, bin),
nc AS (SELECT {sel_by}feature, bin, COUNT(*) AS cn FROM nb_ GROUP BY {sel_by}feature, bin),
bt AS (SELECT feature, SUM(cb) AS tb FROM bc GROUP BY feature),
nt AS (SELECT {sel_by}feature, SUM(cn) AS tn FROM nc GROUP BY {sel_by}feature),
f AS (SELECT {on}, COALESCE(cb, 0) AS cb, COALESCE(cn, 0) AS cn
      FROM (SELECT * FROM {grid}) g FULL OUTER JOIN nc USING ({on})),
s AS (SELECT {sel_by}feature, greatest(cb / tb, 1e-6) AS p, greatest(cn / tn, 1e-6) AS q, tn
      FROM f JOIN bt USING (feature) JOIN nt USING ({sel_by}feature))
SELECT {sel_by}feature, FIRST(tn) AS requests, SUM((q - p) * ln(q / p)) AS statistic,
       SUM((q - p) * ln(q / p)) > 0.1 AS drifted
FROM s GROUP BY {sel_by}feature
"""


def _ks_sql(base: str, new: str) -> str:
    return f"""
WITH s AS (SELECT feature, value, 1 AS b, 0 AS n FROM ({_long_sql(base)})
           UNION ALL SELECT feature, value, 0, 1 FROM ({_long_sql(new)})),
c AS (SELECT feature, value, SUM(b) AS cb, SUM(n) AS cn FROM s GROUP BY feature, value),
t AS (SELECT feature, SUM(cb) AS tb, SUM(cn) AS tn FROM c GROUP BY feature),
r AS (SELECT feature, SUM(cb) OVER w AS fb, SUM(cn) OVER w AS fn FROM c
      WINDOW w AS (PARTITION BY feature ORDER BY value
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT feature, max(abs(fb / tb - fn / tn)) AS statistic, max(abs(fb / tb - fn / tn)) > 0.1 AS drifted
FROM r JOIN t USING (feature) GROUP BY feature
"""


def _featurized_sql(table_sql: str) -> str:
    from sparktab.plans.preprocess import FEATURIZE_PASSENGERS_SQL
    return FEATURIZE_PASSENGERS_SQL.format(table=table_sql)


_BASE_SQL = _featurized_sql("passengers")
_NEW_SQL = _featurized_sql("(SELECT *, CAST(NULL AS INTEGER) AS Survived FROM passengers_new)")


def _served_sql() -> str:
    from sparktab.plans.requests import PARSE_REQUESTS_SQL
    return PARSE_REQUESTS_SQL


DETECT_DRIFT_SQL = f"""
SELECT feature, 'psi' AS method, statistic, drifted FROM ({_psi_sql(_BASE_SQL, _NEW_SQL)})
UNION ALL
SELECT feature, 'ks' AS method, statistic, drifted FROM ({_ks_sql(_BASE_SQL, _NEW_SQL)})
"""

SERVING_DRIFT_PSI_SQL = (f"SELECT feature, statistic, drifted FROM "
                         f"({_psi_sql(_BASE_SQL, _served_sql())})")

SERVING_DRIFT_KS_SQL = _ks_sql(_BASE_SQL, _served_sql())

DAILY_SERVING_DRIFT_SQL = f"""
SELECT day, feature, requests, statistic, drifted FROM ({_psi_sql(
    _BASE_SQL, f"SELECT *, CAST(sent_at AS DATE) AS day FROM ({_served_sql()})", by="day")})
"""
