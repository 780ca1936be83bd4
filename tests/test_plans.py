"""Physical plans of the batch queries stay on the JVM: no Python evaluation node."""

import pytest

from sparktab.plans import drift, preprocess, registry, requests, run_metrics

QUERIES = [
    preprocess.featurize_passengers, preprocess.scaled_features, preprocess.imputation_report,
    preprocess.encoding_fallback_report, preprocess.split_label_balance,
    run_metrics.run_f1, run_metrics.run_roc_auc, run_metrics.run_roc_auc_binned,
    run_metrics.logged_vs_measured_auc, run_metrics.run_calibration,
    registry.candidate_leaderboard, registry.best_candidate, registry.model_quality_trend,
    registry.promotion_gate, registry.resolve_serving_model, registry.latest_version_asof,
    requests.parse_requests, requests.quarantine_requests, requests.request_arrival_lag,
    drift.detect_passenger_drift, drift.serving_drift_psi, drift.serving_drift_ks,
]


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, odd_dir, query):
    plan = query(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "PythonUDF"):
        assert node not in plan


def test_featurized_scan_reads_only_used_columns(spark, odd_dir):
    plan = preprocess.featurize_passengers(spark, odd_dir)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "Exchange" not in plan
    for dropped in ("Name", "Ticket", "Cabin"):
        assert f"{dropped}:" not in plan.split("ReadSchema:")[1].split("\n")[0]
