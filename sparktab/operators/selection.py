"""Model selection over run history: leaderboards, winners, versions and promotion.

Winners are picked with a max-over-struct aggregate (partial+final) rather than a sort, and
per-model running numbers and maxima use range-sliced running aggregates, so a model with a
huge history is not funnelled through one task. Registry lookups aggregate the registry
(small) first and join it to the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.functions.encoding import clean_metric
from sparktab.operators.prefix import running_aggregates
from sparktab.sources.workspace import materialize


def candidates(runs: DataFrame, finished_only: bool = True) -> DataFrame:
    """Sweep candidates: one row per run id (copies collapse), NaN metrics as NULL."""
    c = runs.filter(F.col("sweep_id").isNotNull())
    if finished_only:
        c = c.filter(F.col("status") == "FINISHED")
    return c.dropDuplicates(["run_id"]).withColumns(
        {"val_auc": clean_metric("val_auc"), "val_f1": clean_metric("val_f1")})


def _selection_key() -> F.Column:
    # larger is better: AUC, then F1 (NULL lowest), then the earlier candidate
    return F.struct(F.col("val_auc"), F.col("val_f1"), (-F.col("candidate_order")).alias("o"),
                    F.col("run_id"))


def leaderboard(cands: DataFrame) -> DataFrame:
    """Rank candidates inside each sweep by the selection rule; NULL metrics rank last."""
    w = Window.partitionBy("sweep_id").orderBy(
        F.col("val_auc").desc_nulls_last(), F.col("val_f1").desc_nulls_last(),
        F.col("candidate_order").asc_nulls_last(), F.col("run_id"))
    ranked = cands.withColumn("rank", F.row_number().over(w))
    return ranked.withColumn("is_winner", (F.col("rank") == 1) & F.col("val_auc").isNotNull())


def sweep_winners(cands: DataFrame) -> DataFrame:
    """One row per sweep that has a candidate with an AUC: the best by the selection rule,
    with the sweep's earliest candidate start time as ``sweep_start``."""
    scored = cands.filter(F.col("val_auc").isNotNull())
    best = scored.groupBy("model_name", "sweep_id").agg(
        F.max(F.struct(_selection_key().alias("k"), F.col("algorithm"),
                       F.col("candidate_order"))).alias("_w"))
    starts = cands.groupBy("sweep_id").agg(F.min("start_time").alias("sweep_start"))
    return best.join(starts, "sweep_id").select(
        "model_name", "sweep_id", F.col("_w.k.run_id").alias("run_id"),
        F.col("_w.algorithm").alias("algorithm"), F.col("_w.k.val_auc").alias("val_auc"),
        F.col("_w.k.val_f1").alias("val_f1"), F.col("_w.candidate_order").alias("candidate_order"),
        "sweep_start")


def _sweep_time(col: str = "sweep_start") -> F.Column:
    return F.unix_micros(F.col(col)).cast("double")


def versions_from_winners(winners: DataFrame) -> DataFrame:
    """Replay the registry: winners become versions 1, 2, ... of their model in sweep order;
    a version is promoted when its AUC beats every earlier version of the model (the first
    always is); the last promoted one is 'Production', earlier promoted ones 'Archived',
    the rest 'Staging'.

    Beating every earlier version equals beating every earlier *promoted* one, because a
    version that was not promoted never exceeded the running maximum.
    """
    w = materialize(winners.withColumns({"_t": _sweep_time(), "_one": F.lit(1)}))
    seq = running_aggregates(w, ["model_name"], ["_t", "sweep_id"],
                             {"version": ("sum", "_one"), "_prev_max": ("max", "val_auc")},
                             inclusive=False)
    seq = seq.withColumns({
        "version": (F.col("version") + 1).cast("int"),
        "promoted": F.col("_prev_max").isNull() | (F.col("val_auc") > F.col("_prev_max"))})
    last = seq.filter("promoted").groupBy("model_name").agg(F.max("version").alias("_last"))
    out = seq.join(last, "model_name", "left")
    stage = (F.when(~F.col("promoted"), F.lit("Staging"))
              .when(F.col("version") == F.col("_last"), F.lit("Production"))
              .otherwise(F.lit("Archived")))
    return out.select("model_name", "version", "sweep_id", "run_id", "val_auc", "promoted",
                      stage.alias("stage"))


def quality_trend(winners: DataFrame) -> DataFrame:
    """Per model, each winning AUC in sweep order with the best reached so far."""
    w = materialize(winners.withColumns({"_t": _sweep_time(), "_one": F.lit(1)}))
    seq = running_aggregates(w, ["model_name"], ["_t", "sweep_id"],
                             {"_n_before": ("sum", "_one"), "_before": ("max", "val_auc")},
                             inclusive=False)
    return seq.select(
        "model_name", (F.col("_n_before") + 1).cast("int").alias("seq"), "sweep_id", "val_auc",
        F.greatest("_before", "val_auc").alias("best_so_far"),
        (F.col("_before").isNull() | (F.col("val_auc") > F.col("_before"))).alias("improved"))


def latest_sweep_winner(winners: DataFrame) -> DataFrame:
    """Each model's winner of its latest sweep (by earliest start time, then sweep id)."""
    best = winners.groupBy("model_name").agg(
        F.max(F.struct("sweep_start", "sweep_id", "run_id", "val_auc")).alias("_l"))
    return best.select("model_name", F.col("_l.sweep_id").alias("sweep_id"),
                       F.col("_l.run_id").alias("run_id"), F.col("_l.val_auc").alias("val_auc"))


def newest_in_stage(versions: DataFrame, stage: str | None = None) -> DataFrame:
    """Per model (and per lower-cased stage when ``stage`` is None), the version with the
    latest creation time, then the highest number. Stages compare ignoring case."""
    v = versions.withColumn("_stage", F.lower("current_stage"))
    keys = ["model_name"]
    if stage is not None:
        v = v.filter(F.col("_stage") == stage.lower())
    else:
        keys.append("_stage")
    best = v.groupBy(*keys).agg(
        F.max(F.struct("created_at", "version", "run_id", "source")).alias("_n"))
    return best.select(*keys, F.col("_n.version").alias("version"),
                       F.col("_n.run_id").alias("run_id"), F.col("_n.source").alias("source"),
                       F.col("_n.created_at").alias("created_at"))


def incumbents(versions: DataFrame, runs: DataFrame, stage: str = "Production") -> DataFrame:
    """Per registered model: its newest version in ``stage`` and that run's logged AUC."""
    models = versions.select("model_name").distinct()
    newest = newest_in_stage(versions, stage)
    aucs = runs.dropDuplicates(["run_id"]).select("run_id", clean_metric("val_auc").alias("val_auc"))
    return (models.join(newest, "model_name", "left")
                  .join(aucs, "run_id", "left")
                  .select("model_name", "version", "run_id", "val_auc"))


def promotion_decisions(challengers: DataFrame, incumbent: DataFrame) -> DataFrame:
    """Promote when there is no incumbent AUC or the challenger's is strictly greater; a
    NULL or NaN challenger AUC never promotes, and equal AUCs do not."""
    j = challengers.join(incumbent.select("model_name", F.col("val_auc").alias("incumbent_auc")),
                         "model_name", "left")
    challenger = clean_metric("val_auc")
    # a challenger without a usable AUC never promotes
    promote = challenger.isNotNull() & (F.col("incumbent_auc").isNull()
                                        | (challenger > F.col("incumbent_auc")))
    return j.select("model_name", "sweep_id", "run_id", F.col("val_auc").alias("challenger_auc"),
                    "incumbent_auc", promote.alias("promote"))
