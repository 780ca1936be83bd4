"""Choosing settings by cross-validation, and what the chosen model relies on."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions.encoding import keyed_hash_prefix
from sparktab.operators import metrics
from sparktab.operators import models as mdl
from sparktab.operators.sampling import shuffled_columns
from sparktab.plans.preprocess import read_raw
from sparktab.plans.training import (DEFAULT_MODEL, labelled_parts, laid_out, measure, sweep,
                                     train_sweep_job)
from sparktab.sources.artifacts import load_model, save_model
from sparktab.sources.runlog import RUNS_SCHEMA, append_rows
from sparktab.sources.tables import table_path
from sparktab.sources.workspace import run_folder
from sparktab.spec import PASSENGERS, FeatureSpec

FOLDS = 3


def settings(seed: int = 42) -> list[tuple[str, str, object]]:
    """(algorithm, setting, estimator) to choose from, in order of preference among equals."""
    return [("LogReg", "reg=0", mdl.logistic()),
            ("LogReg", "reg=0.1", mdl.logistic().setRegParam(0.1)),
            ("RandomForest", "depth=8", mdl.forest(seed)),
            ("RandomForest", "depth=4", mdl.forest(seed, max_depth=4)),
            ("GBT", "depth=5", mdl.boosted(seed)),
            ("GBT", "depth=3", mdl.boosted(seed, max_depth=3))]


def with_folds(rows: DataFrame, key: str, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """Add ``fold``, 0 to ``folds`` - 1, from a hash of ``key``: rows that share a key share a fold.
    The hash is not the one that splits off the validation part."""
    prefix = keyed_hash_prefix(key, seed + 1)
    return rows.withColumn("fold", F.conv(prefix, 16, 10).cast("long") % folds)


def cross_validate(rows: DataFrame, choices: list[tuple[str, str, object]],
                   spec: FeatureSpec = PASSENGERS, folds: int = FOLDS) -> list[float | None]:
    """Mean AUC of each choice over the folds of ``rows``, each time fitted, scaling included, on
    the other folds; None if a fold lacks a class."""
    found = []
    for fold in range(folds):
        held_out = F.col("fold") == fold
        train = laid_out(rows.where(~held_out), spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            results = sweep(train, rows.where(held_out),
                            [(name, estimator) for name, _, estimator in choices], spec)
            found.append([r["val_auc"] for r in results])
        finally:
            train.unpersist()
    return [None if None in aucs else sum(aucs) / folds for aucs in zip(*found)]


def tune_job(spark: SparkSession, input_path: str, export_path: str, runs_path: str,
             model_name: str = DEFAULT_MODEL, spec: FeatureSpec = PASSENGERS, seed: int = 42
             ) -> DataFrame:
    """Tune the candidates on the training part of raw labelled rows.

    The best setting by mean AUC over the folds, the earlier among equals, is fitted again on the
    whole training part and written to ``export_path``; only then is it measured on the validation
    part, which influences nothing. Each setting is logged as a run. Returns one row a setting.
    """
    started = dt.datetime.now(dt.timezone.utc)
    parts = with_folds(labelled_parts(read_raw(spark, input_path, spec), spec, seed), spec.id_col,
                       seed=seed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, choices = parts.where("part = 'train'"), settings(seed)
        aucs = cross_validate(train, choices, spec)
        best = max(range(len(choices)), key=lambda i: (-1.0 if aucs[i] is None else aucs[i], -i))
        whole = laid_out(train, spec).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            save_model(mdl.fit(whole, spec.features, choices[best][2]), export_path)
        finally:
            whole.unpersist()
        final = measure(mdl.score(load_model(export_path), parts.where("part = 'validation'")))
        val_auc = final.first()["val_auc"]
    finally:
        parts.unpersist()
    ended = dt.datetime.now(dt.timezone.utc)
    append_rows(spark.createDataFrame(
        [(uuid.uuid4().hex, model_name, f"TUNE_{name} {setting}", name, n + 1, "FINISHED", started,
          ended, auc, export_path if n == best else None)
         for n, ((name, setting, _), auc) in enumerate(zip(choices, aucs))],
        "run_id string, model_name string, run_name string, algorithm string, candidate_order int, "
        "status string, start_time timestamp, end_time timestamp, val_auc double, "
        "model_path string"), runs_path, RUNS_SCHEMA)
    return spark.createDataFrame(
        [(name, setting, auc, n == best, val_auc if n == best else None)
         for n, ((name, setting, _), auc) in enumerate(zip(choices, aucs))],
        "algorithm string, setting string, cv_auc double, is_best boolean, val_auc double")


def tune_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the candidates on the passengers table."""
    out = run_folder(spark, "tuning")
    return tune_job(spark, table_path(data_dir, "passengers"), f"{out}/model_export", f"{out}/runs")


def importance(model, rows: DataFrame, spec: FeatureSpec = PASSENGERS, seed: int = 42) -> DataFrame:
    """Per feature the AUC of ``model`` on ``rows``, the AUC with that feature alone in random
    order among them, and what is lost. All variants are scored in one pass."""
    variants = shuffled_columns(rows.select(*spec.features, "label"), spec.features, seed)
    aucs = metrics.roc_auc(mdl.score(model, variants), "label", mdl.class1("rawPrediction"),
                           ("shuffled",)).select("shuffled", "auc").collect()
    found = {r["shuffled"]: r["auc"] for r in aucs}     # one row a feature, and one for all
    base = found.get(None)
    lost = lambda auc: None if base is None or auc is None else base - auc
    return rows.sparkSession.createDataFrame(
        [(f, base, found.get(f), lost(found.get(f))) for f in spec.features],
        "feature string, base_auc double, shuffled_auc double, importance double")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the best candidate of the training job relies on, by its validation rows."""
    out, passengers = run_folder(spark, "importance"), table_path(data_dir, "passengers")
    train_sweep_job(spark, passengers, f"{out}/model_export", f"{out}/metrics", DEFAULT_MODEL,
                    f"{out}/runs")
    held_out = labelled_parts(read_raw(spark, passengers, PASSENGERS)).where("part = 'validation'")
    return importance(load_model(f"{out}/model_export"), held_out)
