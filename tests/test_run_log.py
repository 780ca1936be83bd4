"""The run log across jobs, and selection rules, on made-up rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktab.plans import registry, run_metrics, training
from sparktab.sources.runlog import (RUN_KEY, RUNS_SCHEMA, VERSIONS_SCHEMA, append_rows,
                                     read_log, read_or_empty)
from sparktab.spec import PASSENGERS


def runs(spark, ids, **columns):
    df = spark.createDataFrame([(i,) for i in ids], "run_id string").withColumn(
        "model_name", F.lit("made-up"))
    return df.withColumns({c: F.lit(v) for c, v in columns.items()})


def test_appended_and_merged_runs_stay_readable(spark, tmp_path):
    log, preds = str(tmp_path / "runs"), str(tmp_path / "predictions")
    append_rows(runs(spark, [f"r{i}" for i in range(50)], val_auc=0.7), log, RUNS_SCHEMA)
    spark.createDataFrame([("r1", 1, [0.1, 0.9], [0.1, 0.9], 1.0), ("new", 0, [1.0, 0.0], [1.0, 0.0], 0.0)],
                          "run_id string, label int, rawPrediction array<double>, "
                          "probability array<double>, prediction double").write.parquet(preds)
    run_metrics.upsert_evaluations_job(spark, log, preds)
    append_rows(runs(spark, ["later"]), log, RUNS_SCHEMA)
    run_metrics.evaluation_records_job(spark, preds, str(tmp_path / "metrics"), log)
    rows = read_log(spark, log, RUNS_SCHEMA, RUN_KEY).collect()
    assert len(rows) == 50 + 2 + 2 and len({r.run_id for r in rows}) == len(rows)
    measured = next(r for r in rows if r.run_id == "r1")
    assert (measured.val_auc, measured.test_f1, measured.model_name) == (0.7, 1.0, "made-up")
    records = [r for r in rows if r.run_name == "EVALUATE_ON_TEST_DATA" and len(r.run_id) == 32]
    assert sorted(str(r.model_name) for r in records) == ["None", "made-up"]


def test_only_a_missing_log_is_empty(spark, tmp_path):
    assert read_or_empty(spark, str(tmp_path / "none"), RUNS_SCHEMA).count() == 0
    (tmp_path / "broken").mkdir()
    (tmp_path / "broken" / "part-0.parquet").write_text("no Parquet file")
    with pytest.raises(Exception, match="not a Parquet file"):
        read_or_empty(spark, str(tmp_path / "broken"), RUNS_SCHEMA).count()


@pytest.mark.parametrize("aucs, stages", [
    ([None, 0.6], ["Staging", "Production"]), ([0.7, float("nan"), 0.7], ["Production", "Staging", "Staging"]),
    ([0.7, 0.8], ["Archived", "Production"])])
def test_promotion_needs_a_better_auc(spark, tmp_path, aucs, stages):
    log, versions = str(tmp_path / "runs"), str(tmp_path / "registry")
    for i, auc in enumerate(aucs):
        append_rows(runs(spark, [f"r{i}"]).withColumn("val_auc", F.lit(auc)), log, RUNS_SCHEMA)
        found = training.register_winner(spark, versions, log, "made-up", f"r{i}", auc, f"path{i}")
    assert [r.current_stage for r in found.orderBy("version").collect()] == stages


def test_a_winner_without_algorithm_leaves_no_runner_up_winner(spark, tmp_path):
    rows = [("a", 1, None, 0.9), ("b", 2, "GBT", 0.8), ("c", 3, "LogReg", 0.7)]
    spark.createDataFrame(rows, "run_id string, candidate_order int, algorithm string, val_auc double") \
        .selectExpr("*", "'m' as model_name", "1L as sweep_id", "'FINISHED' as status",
                    "'x' as run_name", "0.5D as val_f1", "timestamp'2026-01-01' as start_time") \
        .write.parquet(str(tmp_path / "runs.parquet"))
    found = {r.algorithm: (r.entered, r.won) for r in
             registry.algorithm_win_rates(spark, str(tmp_path)).collect()}
    assert found == {"GBT": (1, 0), "LogReg": (1, 0)}


def test_the_layout_for_fits_ignores_the_input_partitions(spark):
    rows = spark.range(500).select((F.col("id") % 200).alias("PassengerId"), F.col("id").alias("x"))
    placed = lambda df: [tuple(r) for r in training.laid_out(df).select(
        F.spark_partition_id(), "PassengerId", "x").collect()]
    assert placed(rows.repartition(3)) == placed(rows.repartition(7, "x"))
    assert len({p[0] for p in placed(rows)}) == training.LEAST_PARTITIONS


def test_large_training_data_fill_every_core_with_similar_rows_together(spark):
    rows = spark.range(1_000_000).select(
        F.col("id").alias(PASSENGERS.id_col),
        *[F.pmod(F.xxhash64("id"), F.lit(n)).alias(f) for n, f in enumerate(PASSENGERS.features, 2)])
    placed = training.laid_out(rows)
    assert placed.rdd.getNumPartitions() == 10
    first = [tuple(r) for r in placed.where(F.spark_partition_id() == 0)
             .select(*PASSENGERS.features).limit(2000).collect()]
    assert first == sorted(first)
