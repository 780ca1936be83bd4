"""Per-run evaluation metrics over logged predictions, and the evaluation records they feed.

Every query here groups the prediction log by run. Aggregations are partial+final, and the
exact ROC area spreads each run's distinct scores over value ranges, so the run that holds
a large share of all rows does not serialise the job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions.encoding import clean_metric, probability_text
from sparktab.operators import metrics
from sparktab.sources.csv import write_csv
from sparktab.sources.runlog import (RUN_KEY, RUNS_SCHEMA, append_rows, compact_log, read_log,
                                     upsert)
from sparktab.sources.tables import table
from sparktab.sources.workspace import materialize, run_folder

RUN = ("run_id",)
EXPORT_SCHEMA = "PassengerId bigint, prediction double, probability_str string"
SUMMARY_SCHEMA = "run_id string, test_auc double, test_f1 double, n_predictions bigint"


def _class1_score():
    return F.element_at("rawPrediction", 2)


def run_confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp and fn of class 1 for every run of the prediction log."""
    preds = table(spark, data_dir, "val_predictions")
    return metrics.confusion(preds, "label", "prediction", RUN)


def run_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and positive-class F1 per run."""
    preds = table(spark, data_dir, "val_predictions")
    return metrics.f1(preds, "label", "prediction", RUN)


def run_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each run's class-1 raw score, with its positive/negative counts."""
    preds = table(spark, data_dir, "val_predictions")
    return metrics.roc_auc(preds, "label", _class1_score(), RUN)


def run_roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area per run from a curve of about 1000 points, as MLlib's evaluator computes it."""
    preds = table(spark, data_dir, "val_predictions")
    return metrics.roc_auc_binned(preds, "label", _class1_score(), RUN, num_bins=1000)


def run_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows logged per run, whatever their label or score."""
    return metrics.prediction_count(table(spark, data_dir, "val_predictions"), RUN)


def evaluation_summary(preds: DataFrame) -> DataFrame:
    """Per run: test AUC and F1 when any row has a 0/1 label, else the prediction count.

    The predictions are read once, into counts per run and distinct score.
    """
    lab = F.col("label")
    scores = materialize(metrics.score_counts(preds, lab, _class1_score(), RUN, (
        F.count(F.lit(1)).alias("rows"), F.count_if(lab.isin(0, 1)).alias("labelled"),
        *metrics.confusion_columns(lab, F.col("prediction")))))
    auc = metrics.roc_auc_of_counts(scores, RUN)
    counts = scores.groupBy(*RUN).agg(
        *[F.sum(c).alias(c) for c in ("rows", "labelled", "tp", "fp", "fn")])
    f1 = metrics.precision_recall_f1(counts, ("run_id", "rows", "labelled"))
    joined = f1.join(auc, "run_id")
    has_label = F.col("labelled") > 0
    return joined.select(
        "run_id",
        F.when(has_label, F.col("auc")).alias("test_auc"),
        F.when(has_label, F.col("f1")).alias("test_f1"),
        F.when(~has_label, F.col("rows")).alias("n_predictions"),
    )


def evaluation_records_job(spark: SparkSession, predictions_path: str, metrics_path: str,
                           runs_path: str, measured_runs: str | None = None) -> DataFrame:
    """Measure every run of a prediction log, write the records as JSON and log each as an
    evaluation run of its own, under the model of the run it measured. ``measured_runs`` is the log
    that names these models (default: ``runs_path``). Returns the records."""
    summary = evaluation_summary(spark.read.parquet(predictions_path))
    summary.write.mode("overwrite").json(metrics_path)
    written = spark.read.schema(SUMMARY_SCHEMA).json(metrics_path)
    models = read_log(spark, measured_runs or runs_path, RUNS_SCHEMA, RUN_KEY) \
        .select("run_id", "model_name")
    own_id = F.md5(F.concat_ws(":", F.lit(uuid.uuid4().hex), "run_id"))
    records = written.join(models, "run_id", "left").select(
        own_id.alias("run_id"), "model_name",
        F.lit("EVALUATE_ON_TEST_DATA").alias("run_name"), F.lit("FINISHED").alias("status"),
        F.current_timestamp().alias("start_time"), F.current_timestamp().alias("end_time"),
        "test_auc", "test_f1", "n_predictions")
    append_rows(records, runs_path, RUNS_SCHEMA)
    return written


def run_evaluation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation record of every run, as written (JSON) by the evaluation job."""
    out = run_folder(spark, "evaluation-records")
    return evaluation_records_job(
        spark, f"{data_dir.rstrip('/')}/val_predictions.parquet",
        f"{out}/metrics", f"{out}/runs", f"{data_dir.rstrip('/')}/runs.parquet")


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run the probability threshold with the best F1, and what 0.5 gives instead."""
    return metrics.best_thresholds(table(spark, data_dir, "val_predictions"), "label",
                                   F.get("probability", F.lit(1)), RUN)


DECISION_THRESHOLDS_SQL = """
WITH u AS (SELECT run_id, label, probability[2] AS p FROM val_predictions
           WHERE label IN (0, 1) AND probability[2] IS NOT NULL AND NOT isnan(probability[2])),
c AS (SELECT run_id, p, SUM(label) AS pos, SUM(1 - label) AS neg FROM u GROUP BY ALL
      UNION ALL SELECT DISTINCT run_id, t, 0, 0 FROM u, (VALUES (0.0), (0.5)) AS v(t)),
d AS (SELECT run_id, p, SUM(pos) AS pos, SUM(neg) AS neg FROM c GROUP BY ALL),
above AS (SELECT run_id, p, SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
                 SUM(pos) OVER (PARTITION BY run_id) AS positives FROM d
          WINDOW w AS (PARTITION BY run_id ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING
                       AND CURRENT ROW EXCLUDE CURRENT ROW)),
f AS (SELECT run_id, p, positives, p IN (SELECT 0.0 UNION SELECT u.p FROM u
                                        WHERE u.run_id = above.run_id) AS offered,
             CASE WHEN coalesce(tp, 0) = 0 THEN 0.0 ELSE 2 * tp / (positives + tp + fp) END AS f1
      FROM above),
best AS (SELECT run_id, arg_max(p, (f1, -p)) FILTER (offered) AS threshold,
                max(f1) FILTER (offered) AS best_f1, max(f1) FILTER (p = 0.5) AS f1_at_half
         FROM f WHERE positives > 0 GROUP BY run_id)
SELECT r.run_id, threshold, best_f1, f1_at_half
FROM (SELECT DISTINCT run_id FROM val_predictions) r LEFT JOIN best USING (run_id)
"""


def export_predictions(scored: DataFrame, id_col: str | None = "PassengerId") -> DataFrame:
    """The prediction export: id (when present), predicted class and probability text."""
    cols = [id_col] if id_col and id_col in scored.columns else []
    return scored.select(*cols, F.col("prediction").cast("double").alias("prediction"),
                         probability_text("probability").alias("probability_str"))


def export_run_predictions(spark: SparkSession, data_dir: str,
                           run_id: str = "c0d1e2f3a4b5968778695a4b3c2d1e0f") -> DataFrame:
    """Write one run's logged predictions as a headed CSV export; return the export read
    back, which holds exactly the written text."""
    preds = table(spark, data_dir, "val_predictions").filter(F.col("run_id") == run_id)
    path = f"{run_folder(spark, 'prediction-export')}/predictions_csv"
    write_csv(export_predictions(preds), path)
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(path)


def logged_vs_measured_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's logged AUC beside the AUC re-measured from its logged predictions."""
    runs = table(spark, data_dir, "runs")
    logged = (runs.groupBy("run_id")
                  .agg(F.first(F.coalesce(clean_metric("val_auc"), clean_metric("test_auc")),
                               ignorenulls=True).alias("logged_auc")))
    measured = metrics.roc_auc(table(spark, data_dir, "val_predictions"), "label",
                               _class1_score(), RUN)
    return (logged.join(measured, "run_id")
                  .select("run_id", "logged_auc", F.col("auc").alias("measured_auc"),
                          (F.col("auc") - F.col("logged_auc")).alias("difference")))


def calibration(preds: DataFrame, bins: int = 10, by: tuple[str, ...] = RUN) -> DataFrame:
    """Reliability table: per group and equal-width bin of the class-1 probability, the
    rows, the mean predicted probability and the observed share of positives.

    Rows count when their label is 0/1 and the probability is a number; a probability of
    exactly 1 falls in the top bin. One partial+final aggregate.
    """
    p1 = F.element_at("probability", 2)
    usable = preds.filter(F.col("label").isin(0, 1) & p1.isNotNull() & ~F.isnan(p1))
    b = F.least(F.greatest(F.floor(p1 * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    out = usable.groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg(p1).alias("mean_probability"),
        F.avg(F.col("label").cast("double")).alias("positive_rate"))
    return out


def run_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and tenth of the class-1 probability: rows, mean prediction, positive rate."""
    return calibration(table(spark, data_dir, "val_predictions"))


MERGED_COLUMNS = ("run_id", "model_name", "run_name", "status", "val_auc", "val_f1",
                  "test_auc", "test_f1", "n_predictions")


def merge_evaluations(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Runs with new evaluation records take the re-measured test metrics; runs unknown to
    the log become finished evaluation runs; all other runs keep their logged values."""
    cur = current.dropDuplicates(["run_id"]).withColumn("_logged", F.lit(True))
    upd = updates.select("run_id", F.lit(True).alias("_upd"),
                         F.col("test_auc").alias("_auc"), F.col("test_f1").alias("_f1"),
                         F.col("n_predictions").alias("_n"))
    j = cur.join(upd, "run_id", "full_outer")
    new = F.col("_logged").isNull()
    upd_flag = F.coalesce(F.col("_upd"), F.lit(False))
    return j.withColumns({
        "run_name": F.when(new, F.lit("EVALUATE_ON_TEST_DATA")).otherwise(F.col("run_name")),
        "status": F.when(new, F.lit("FINISHED")).otherwise(F.col("status")),
        "test_auc": F.when(upd_flag, F.col("_auc")).otherwise(F.col("test_auc")),
        "test_f1": F.when(upd_flag, F.col("_f1")).otherwise(F.col("test_f1")),
        "n_predictions": F.when(upd_flag, F.col("_n")).otherwise(F.col("n_predictions")),
    }).drop("_logged", "_upd", "_auc", "_f1", "_n")


def upsert_evaluations_job(spark: SparkSession, runs_path: str, predictions_path: str) -> DataFrame:
    """Re-measure every run of a prediction log and upsert the results into the run log
    at ``runs_path`` by run id. Rerunning leaves one row per run id."""
    updates = evaluation_summary(spark.read.parquet(predictions_path))
    return upsert(spark, runs_path, updates, "run_id", RUNS_SCHEMA, RUN_KEY, merge_evaluations)


def _merged_log(spark: SparkSession, data_dir: str) -> str:
    """A stored copy of the run log with re-measured evaluation metrics merged into it."""
    path = f"{run_folder(spark, 'run-log')}/runs"
    append_rows(table(spark, data_dir, "runs"), path, RUNS_SCHEMA)
    upsert_evaluations_job(spark, path, f"{data_dir.rstrip('/')}/val_predictions.parquet")
    return path


def upsert_evaluation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run log after merging re-measured evaluation metrics into a stored copy of it."""
    return read_log(spark, _merged_log(spark, data_dir), RUNS_SCHEMA, RUN_KEY).select(*MERGED_COLUMNS)


def compact_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged run log as read after its compaction, with one stored record per run."""
    path = _merged_log(spark, data_dir)
    for part in compact_log(spark, path, RUNS_SCHEMA, RUN_KEY):
        # this run wrote the whole log, in a folder of its own, and nothing else reads it yet
        outdated = spark._jvm.org.apache.hadoop.fs.Path(part)
        outdated.getFileSystem(spark._jsc.hadoopConfiguration()).delete(outdated, True)
    return read_log(spark, path, RUNS_SCHEMA, RUN_KEY)


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the
# queries above return; tests compare each query with it.

RUN_CONFUSION_COUNTS_SQL = """
SELECT run_id,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       COUNT(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
FROM val_predictions GROUP BY run_id
"""

RUN_F1_SQL = """
WITH c AS (""" + RUN_CONFUSION_COUNTS_SQL + """),
pr AS (SELECT run_id,
              CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall
       FROM c)
SELECT run_id, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0
            ELSE 2 * precision * recall / (precision + recall) END AS f1
FROM pr
"""

RUN_ROC_AUC_SQL = """
WITH u AS (SELECT run_id, label, rawPrediction[2] AS s FROM val_predictions
           WHERE label IN (0, 1) AND NOT isnan(rawPrediction[2])),
c AS (SELECT run_id, s, SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS p,
             SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS n FROM u GROUP BY run_id, s),
r AS (SELECT run_id, p, n, COALESCE(SUM(n) OVER (PARTITION BY run_id ORDER BY s
             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb FROM c),
a AS (SELECT run_id, SUM(p) AS pp, SUM(n) AS nn, SUM(p * (nb + n / 2.0)) AS w
      FROM r GROUP BY run_id)
SELECT k.run_id, CAST(COALESCE(a.pp, 0) AS BIGINT) AS positives,
       CAST(COALESCE(a.nn, 0) AS BIGINT) AS negatives,
       CASE WHEN a.pp > 0 AND a.nn > 0 THEN a.w / (a.pp * a.nn) END AS auc
FROM (SELECT DISTINCT run_id FROM val_predictions) k LEFT JOIN a USING (run_id)
"""

RUN_PREDICTION_COUNTS_SQL = """
SELECT run_id, COUNT(*) AS n_predictions FROM val_predictions GROUP BY run_id
"""

RUN_EVALUATION_SUMMARY_SQL = """
WITH auc AS (""" + RUN_ROC_AUC_SQL + """), f1 AS (""" + RUN_F1_SQL + """),
cnt AS (SELECT run_id, COUNT(*) AS n, COUNT(*) FILTER (WHERE label IN (0, 1)) AS labelled
        FROM val_predictions GROUP BY run_id)
SELECT cnt.run_id,
       CASE WHEN labelled > 0 THEN auc.auc END AS test_auc,
       CASE WHEN labelled > 0 THEN f1.f1 END AS test_f1,
       CASE WHEN labelled = 0 THEN n END AS n_predictions
FROM cnt JOIN auc USING (run_id) JOIN f1 USING (run_id)
"""

LOGGED_VS_MEASURED_AUC_SQL = """
WITH logged AS (
  SELECT run_id, MAX(COALESCE(CASE WHEN NOT isnan(val_auc) THEN val_auc END,
                              CASE WHEN NOT isnan(test_auc) THEN test_auc END)) AS logged_auc
  FROM runs GROUP BY run_id),
m AS (""" + RUN_ROC_AUC_SQL + """)
SELECT run_id, logged_auc, m.auc AS measured_auc, m.auc - logged_auc AS difference
FROM logged JOIN m USING (run_id)
"""

RUN_CALIBRATION_SQL = """
SELECT run_id, CAST(least(greatest(floor(probability[2] * 10), 0), 9) AS INTEGER) AS bin,
       COUNT(*) AS rows, avg(probability[2]) AS mean_probability,
       avg(CAST(label AS DOUBLE)) AS positive_rate
FROM val_predictions
WHERE label IN (0, 1) AND probability[2] IS NOT NULL AND NOT isnan(probability[2])
GROUP BY 1, 2
"""

UPSERT_EVALUATION_RUNS_SQL = """
WITH cur AS (SELECT DISTINCT ON (run_id) * FROM runs),
upd AS (""" + RUN_EVALUATION_SUMMARY_SQL + """)
SELECT COALESCE(cur.run_id, upd.run_id) AS run_id, cur.model_name,
       CASE WHEN cur.run_id IS NULL THEN 'EVALUATE_ON_TEST_DATA' ELSE cur.run_name END AS run_name,
       CASE WHEN cur.run_id IS NULL THEN 'FINISHED' ELSE cur.status END AS status,
       cur.val_auc, cur.val_f1,
       CASE WHEN upd.run_id IS NOT NULL THEN upd.test_auc ELSE cur.test_auc END AS test_auc,
       CASE WHEN upd.run_id IS NOT NULL THEN upd.test_f1 ELSE cur.test_f1 END AS test_f1,
       CASE WHEN upd.run_id IS NOT NULL THEN upd.n_predictions ELSE cur.n_predictions END
         AS n_predictions
FROM cur FULL OUTER JOIN upd ON cur.run_id = upd.run_id
"""

COMPACT_RUN_LOG_SQL = """
WITH merged AS (""" + UPSERT_EVALUATION_RUNS_SQL + """),
logged AS (SELECT DISTINCT ON (run_id) * FROM runs)
SELECT m.run_id, m.model_name, m.run_name, algorithm, sweep_id, candidate_order, m.status,
       start_time, end_time, m.val_auc, m.val_f1, m.test_auc, m.test_f1, m.n_predictions, model_path
FROM merged m LEFT JOIN logged USING (run_id)
"""
