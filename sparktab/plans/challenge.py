"""Retraining that promotes a model only where it beats the version in production on the same rows.

AUCs logged by training runs were measured on different data, so they do not tell which of two models
is better. Here the challenger and every Production version score the same held-out rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sparktab.operators.requests import FIELDS
from sparktab.operators.selection import newest_in_stage
from sparktab.plans import training
from sparktab.plans.preprocess import read_raw
from sparktab.plans.scoring import WEIGHTS
from sparktab.sources.runlog import (RUN_KEY, RUNS_SCHEMA, VERSION_KEY, VERSIONS_SCHEMA,
                                     append_rows, conform, read_log, upsert)
from sparktab.sources.tables import table, table_path
from sparktab.sources.workspace import materialize, run_folder

ROWS_PER_BLOCK = 1_000_000
LEAST_TASKS = 32


def _scores(rows: pd.DataFrame, models: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per model the usable log-odds of ``rows`` in ascending order and their ``times``, added up in
    the order of ``class1_score``."""
    features = [rows[f].to_numpy("float64") for f in FIELDS]
    times = rows["times"].to_numpy()
    for intercept, *weights in models[list(WEIGHTS)].astype("float64").itertuples(index=False):
        score = np.full(len(rows), intercept)
        with np.errstate(all="ignore"):     # an infinite fare gives an infinite or no score
            for feature, weight in zip(features, weights):
                score += feature * weight
        order = np.argsort(score)
        order = order[:len(score) - np.isnan(score).sum()]      # NaN sorts last
        yield score[order], times[order]


def _compare(models: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """Per model how many pairs of a positive and a negative row it ranks rightly, ties half, and
    the usable rows of both classes."""
    found = []
    sides = (_scores(rows[rows["label"] == label], models) for label in (1, 0))
    for name, (high, p), (low, n) in zip(models["model_name"], *sides):
        upto = np.concatenate([[0], np.cumsum(n)])
        below, through = (upto[np.searchsorted(low, high, side)] for side in ("left", "right"))
        found.append((name, float((p * (below + through)).sum()) / 2, int(p.sum()), int(n.sum())))
    return pd.DataFrame(found, columns=["model_name", "wins", "p", "n"])


def production_aucs(versions: DataFrame, weights: DataFrame, held_out: DataFrame) -> DataFrame:
    """Per registered model its newest Production version, that version's AUC on ``held_out``, and
    the number of its next version.

    ``held_out`` has the features and a 0/1 ``label``. The AUC is NULL without a version, weights or
    one of the classes. Equal rows are counted first and scored once. The rows lie in blocks by their
    features; each block's positives meet each block's negatives, and a task ranks one such pair
    with a share of the models. So scores, one for each row and model, never leave their task.
    """
    newest = newest_in_stage(versions, "Production")
    models = materialize(newest.join(weights, "source").dropDuplicates(["model_name"])
                         .select("model_name", *WEIGHTS))
    rows = materialize(held_out.where("label IN (0, 1)").groupBy("label", *FIELDS)
                       .agg(F.count("*").alias("times")))
    blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    shares = max(1, min(models.count(), -(-LEAST_TASKS // blocks ** 2)))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    place = lambda n, *by: F.pmod(F.xxhash64(*by), F.lit(n)).cast("int")

    blocked = rows.withColumns({"own": place(blocks, *FIELDS), "other": each(blocks)})
    positive = F.col("label") == 1
    met = blocked.select(
        "label", "times", *FIELDS, F.when(positive, F.col("own")).otherwise(F.col("other")).alias("ups"),
        F.when(positive, F.col("other")).otherwise(F.col("own")).alias("downs"),
        each(shares).alias("share"))
    asked = models.withColumn("share", place(shares, "model_name")) \
        .withColumn("ups", each(blocks)).withColumn("downs", each(blocks))
    pair = ("ups", "downs", "share")
    ranked = asked.groupBy(*pair).cogroup(met.groupBy(*pair)).applyInPandas(
        _compare, "model_name string, wins double, p long, n long")
    # every block met each block of the other class, so both counts hold each row `blocks` times
    totals = ranked.groupBy("model_name").agg(
        F.sum("wins").alias("wins"), *[(F.sum(c) / blocks).alias(c) for c in "pn"])
    auc = totals.select("model_name", F.when((F.col("p") > 0) & (F.col("n") > 0),
                                             F.col("wins") / (F.col("p") * F.col("n")))
                        .alias("production_auc"))
    return versions.groupBy("model_name").agg((F.max("version") + 1).alias("new_version")) \
        .join(newest.select("model_name", F.col("version").alias("production_version")),
              "model_name", "left") \
        .join(auc, "model_name", "left")


def register_challenger(spark: SparkSession, registry_path: str, incumbents: DataFrame,
                        challenger: Row) -> DataFrame:
    """Add the challenger (run_id, val_auc, model_path) to every model of ``incumbents`` as a new
    version: in Production, with the earlier Production versions archived, where its AUC is greater
    or there is none to beat, and else in Staging. Returns the decisions."""
    auc = F.lit(challenger.val_auc).cast("double")
    beats = F.col("production_auc").isNull() | (auc > F.col("production_auc"))
    # written first, as the registry they were taken from changes below
    decisions = materialize(incumbents.select(
        "model_name", F.col("production_version").cast("int").alias("production_version"),
        "production_auc", auc.alias("challenger_auc"), (auc.isNotNull() & beats).alias("promote"),
        F.col("new_version").cast("int").alias("new_version")))

    def merge(current: DataFrame, decided: DataFrame) -> DataFrame:
        archived = current.where(F.lower("current_stage") == "production") \
            .join(decided.where("promote"), "model_name", "left_semi") \
            .withColumn("current_stage", F.lit("Archived"))
        new = decided.select(
            "model_name", F.col("new_version").alias("version"),
            F.lit(challenger.run_id).alias("run_id"),
            F.when(F.col("promote"), "Production").otherwise("Staging").alias("current_stage"),
            F.lit(dt.datetime.now(dt.timezone.utc)).alias("created_at"),
            F.lit(challenger.model_path).alias("source"))
        return conform(archived, VERSIONS_SCHEMA).unionByName(conform(new, VERSIONS_SCHEMA))

    upsert(spark, registry_path, decisions, "model_name", VERSIONS_SCHEMA, VERSION_KEY, merge)
    return decisions


def challenge_job(spark: SparkSession, input_path: str, registry_path: str, weights: DataFrame,
                  out: str) -> DataFrame:
    """Train the candidates on raw passengers, export the best under ``out``, and let it challenge the
    Production version of every model in the registry. Returns the decisions."""
    board = training.train_sweep_job(spark, input_path, f"{out}/model_export", f"{out}/metrics",
                                     training.DEFAULT_MODEL, f"{out}/runs")
    run = F.struct("run_id", "val_auc", "model_path")
    challenger = read_log(spark, f"{out}/runs", RUNS_SCHEMA, RUN_KEY) \
        .join(board.where("is_best").select("algorithm"), "algorithm") \
        .agg(F.max_by(run, "sweep_id").alias("run")).first().run
    held_out = training.labelled_parts(read_raw(spark, input_path)).where("part = 'validation'")
    versions = read_log(spark, registry_path, VERSIONS_SCHEMA, VERSION_KEY)
    return register_challenger(spark, registry_path, production_aucs(versions, weights, held_out),
                               challenger)


def challenge_production_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a model trained on the passengers should replace each model's Production version."""
    out = run_folder(spark, "challenge")
    append_rows(table(spark, data_dir, "model_versions"), f"{out}/registry", VERSIONS_SCHEMA)
    return challenge_job(spark, table_path(data_dir, "passengers"), f"{out}/registry",
                         table(spark, data_dir, "model_weights"), out)
