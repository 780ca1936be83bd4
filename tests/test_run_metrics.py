import pytest

from oracle import assert_same, count_reads
from sparktab.operators import metrics
from sparktab.plans import run_metrics as rm

CASES = [
    (rm.run_confusion_counts, rm.RUN_CONFUSION_COUNTS_SQL),
    (rm.run_f1, rm.RUN_F1_SQL),
    (rm.run_roc_auc, rm.RUN_ROC_AUC_SQL),
    (rm.run_prediction_counts, rm.RUN_PREDICTION_COUNTS_SQL),
    (rm.run_evaluation_summary, rm.RUN_EVALUATION_SUMMARY_SQL),
    (rm.logged_vs_measured_auc, rm.LOGGED_VS_MEASURED_AUC_SQL),
    (rm.upsert_evaluation_runs, rm.UPSERT_EVALUATION_RUNS_SQL),
    (rm.run_calibration, rm.RUN_CALIBRATION_SQL),
    (rm.decision_thresholds, rm.DECISION_THRESHOLDS_SQL),
    (rm.compact_run_log, rm.COMPACT_RUN_LOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_upsert_twice_gives_the_same_table(spark, odd_dir, tmp_path):
    from sparktab.sources.runlog import RUN_KEY, RUNS_SCHEMA, append_rows, read_log

    path = str(tmp_path / "runs")
    append_rows(spark.read.parquet(f"{odd_dir}/runs.parquet"), path, RUNS_SCHEMA)
    preds = f"{odd_dir}/val_predictions.parquet"
    rm.upsert_evaluations_job(spark, path, preds)
    once = sorted(map(repr, read_log(spark, path, RUNS_SCHEMA, RUN_KEY).collect()))
    rm.upsert_evaluations_job(spark, path, preds)
    twice = read_log(spark, path, RUNS_SCHEMA, RUN_KEY)
    assert sorted(map(repr, twice.collect())) == once
    assert twice.count() == twice.select("run_id").distinct().count()


def test_evaluation_summary_reads_predictions_once(spark, odd_dir):
    preds = spark.read.parquet(f"{odd_dir}/val_predictions.parquet")
    counted, reads = count_reads(preds, "label")
    rm.evaluation_summary(counted).collect()
    assert reads.value == preds.count()


def test_thresholds_equal_a_trial_of_each(spark):
    # made-up scores: ties, a score of 0, one above 1, unusable rows, groups without a class
    rows = [("a", 1, 0.9), ("a", 0, 0.9), ("a", 1, 0.4), ("a", 0, 0.2), ("a", 1, 0.0), ("a", None, 0.3),
            ("a", 2, 0.8), ("a", 1, float("nan")), ("b", 1, 0.5), ("b", 0, 0.5), ("b", 0, 0.6),
            ("c", 0, 0.7), ("d", None, 0.1), ("e", 1, 0.0), ("f", 1, 0.7), ("f", 1, 0.8)]
    df = spark.createDataFrame(rows, "g string, label int, probability double")
    got = {r["g"]: tuple(r)[1:] for r in metrics.best_thresholds(df, by=("g",)).collect()}
    for group in "abcdef":
        usable = [(y, p) for g, y, p in rows if g == group and y in (0, 1) and p == p]

        def f1(t):
            tp, fp, fn = (sum((y, p > t) == case for y, p in usable)
                          for case in ((1, True), (0, True), (1, False)))
            return 2 * tp / (2 * tp + fp + fn) if tp else 0.0

        best = max((f1(t), -t) for t in {0.0, *(p for _, p in usable)})
        want = (-best[1], best[0], f1(0.5)) if any(y == 1 for y, _ in usable) else (None,) * 3
        assert got[group] == pytest.approx(want)
