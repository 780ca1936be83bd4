"""Batch scoring of the request log with the registered version each request resolved to.

A request asks for a model name and a stage. It is answered by the newest version of that model
that was in the stage, case ignored, when the request arrived. Overlapping stays of versions in a
stage are first turned into disjoint periods with one serving version each, so a request meets one
period and the request log is read once, whatever the number of versions. Versions are served in
logistic form, with the weights of their artifact.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions.encoding import class_label
from sparktab.operators.asof import interval_lookup
from sparktab.operators.requests import FIELDS, valid_requests
from sparktab.operators.selection import newest_in_stage
from sparktab.sources.tables import table
from sparktab.sources.workspace import materialize


def _stage_key(stage: str) -> Column:
    return F.concat_ws("\u0001", F.col("model_name"), F.lower(F.col(stage))).alias("stage_key")


def newest_at_each_time(stays: Iterator[tuple]) -> Iterator[tuple]:
    """Disjoint (start, end, value) periods from stays (start, end, rank, value): at any time the
    value of the highest rank among the stays that cover it. An end of None is open."""
    stays = sorted(stays, key=lambda s: s[0])
    times = sorted({t for s in stays for t in s[:2] if t is not None})
    covering, at = [], 0
    for start, end in zip(times, [*times[1:], None]):
        while at < len(stays) and stays[at][0] <= start:
            _, until, rank, value = stays[at]
            heappush(covering, (tuple(-r for r in rank), at, until, value))
            at += 1
        while covering and covering[0][2] is not None and covering[0][2] <= start:
            heappop(covering)
        if covering:
            yield start, end, covering[0][3]


def serving_periods(history: DataFrame, versions: DataFrame) -> DataFrame:
    """(stage_key, valid_from, valid_to, version): which version serves each model and stage when.

    A group is the stage history of one model and stage, a few rows per registered version.
    """
    micros = lambda c: F.unix_micros(c).alias(c)
    stays = (history.select("model_name", "version", _stage_key("stage"), "valid_from", "valid_to")
             .distinct().join(versions.select("model_name", "version", "created_at").distinct(),
                              ["model_name", "version"])
             .select("stage_key", "version", *map(micros, ("valid_from", "valid_to", "created_at"))))

    def periods(group: pd.DataFrame) -> pd.DataFrame:
        rows = ((int(r.valid_from), None if pd.isna(r.valid_to) else int(r.valid_to),
                 (int(r.created_at), int(r.version)), int(r.version)) for r in group.itertuples())
        found = [(group.stage_key.iloc[0], *p) for p in newest_at_each_time(rows)]
        return pd.DataFrame(found, columns=["stage_key", "start", "end", "version"]).astype(
            {"end": "Int64"})

    return stays.groupBy("stage_key").applyInPandas(
        periods, "stage_key string, start long, end long, version int").select(
        "stage_key", F.timestamp_micros("start").alias("valid_from"),
        F.timestamp_micros("end").alias("valid_to"), "version")


WEIGHTS = ("intercept", *(f"w_{f}" for f in FIELDS))


def class1_score(weights: str) -> Column:
    """Log-odds of class 1: the features times the weights of an artifact, and its intercept."""
    return sum((F.col(f) * F.col(f"{weights}.w_{f}") for f in FIELDS), F.col(f"{weights}.intercept"))


def predicted(probability: Column) -> Column:
    """The class answered for a class-1 probability; NULL without one."""
    return F.when(probability.isNull(), None).when(
        (probability > 0.5) & ~F.isnan(probability), 1).otherwise(0)


def score_requests_with_registry(requests: DataFrame, versions: DataFrame, history: DataFrame,
                                 weights: DataFrame) -> DataFrame:
    """Every valid request with the version that served it and that version's answer.

    ``version`` is NULL when none was in the stage; the answer is NULL then, and when the version's
    artifact has no weights.
    """
    source = versions.groupBy("model_name", "version").agg(F.first("source").alias("source"))
    known = source.join(weights, "source").select("model_name", "version",
                                                  F.struct(*WEIGHTS).alias("weights"))
    served = serving_periods(history, versions) \
        .withColumn("model_name", F.split("stage_key", "\u0001")[0]) \
        .join(known, ["model_name", "version"], "left") \
        .select("stage_key", "valid_from", "valid_to", F.struct("version", "weights").alias("served"))
    asked = valid_requests(requests).withColumn("stage_key", _stage_key("model_stage"))
    probability = 1 / (1 + F.exp(-class1_score("served.weights")))
    prediction = predicted(probability)
    return interval_lookup(asked, "received_at", served, "stage_key", "served").select(
        "request_id", "received_at", "model_name", "model_stage",
        F.col("served.version").alias("version"), probability.alias("probability"),
        prediction.cast("int").alias("prediction"),
        F.when(prediction.isNotNull(), class_label(prediction)).alias("prediction_label"))


def score_with_registry_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid request with the version it resolved to at arrival and its predicted class."""
    return score_requests_with_registry(*(table(spark, data_dir, name) for name in (
        "score_requests", "model_versions", "stage_history", "model_weights")))


def compare_stages(requests: DataFrame, versions: DataFrame, weights: DataFrame) -> DataFrame:
    """Per model with a Production and a Staging version: its valid requests, how many each version
    predicts to be of class 1, and how many answers differ.

    Each request is read once and answered by both. Requests are counted before the models are
    joined, so a model that most of them name sends one row a task. A count that needs a version
    without weights is NULL.
    """
    staged = newest_in_stage(versions).join(
        weights.select("source", F.struct(*WEIGHTS).alias("weights")), "source", "left")
    side = lambda stage: staged.where(F.col("_stage") == stage).select(
        "model_name", F.col("version").alias(f"{stage}_version"), F.col("weights").alias(stage))
    models = materialize(side("production").join(side("staging"), "model_name"))

    # one row a registered model, which adaptive execution broadcasts while that is small
    asked = valid_requests(requests).join(models, "model_name")
    answers = {stage: predicted(1 / (1 + F.exp(-class1_score(stage))))
               for stage in ("production", "staging")}
    counts = asked.withColumns({f"_{stage}": answer for stage, answer in answers.items()}) \
        .groupBy("model_name").agg(
            F.count("*").alias("requests"),
            *[F.sum(f"_{stage}").alias(f"{stage}_survived") for stage in answers],
            F.count_if(F.col("_production") != F.col("_staging")).alias("changed"))
    known = {stage: F.col(stage).isNotNull() for stage in answers}
    count = lambda name, needs: F.when(needs, F.coalesce(name, F.lit(0))).alias(name)
    return models.join(counts, "model_name", "left").select(
        "model_name", "production_version", "staging_version",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        *[count(f"{stage}_survived", has) for stage, has in known.items()],
        count("changed", known["production"] & known["staging"]))


def compare_staged_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers that would change if each model's Staging version took over from Production."""
    return compare_stages(*(table(spark, data_dir, name) for name in (
        "score_requests", "model_versions", "model_weights")))


# Reference SQL (DuckDB dialect) over the valid requests; tests join it with them.
SERVING_VERSION_SQL = """
SELECT r.request_id, r.received_at, r.model_name, r.model_stage,
       (SELECT v.version FROM model_versions v JOIN stage_history h USING (model_name, version)
        WHERE v.model_name = r.model_name AND lower(h.stage) = lower(r.model_stage)
          AND h.valid_from <= r.received_at AND (h.valid_to IS NULL OR r.received_at < h.valid_to)
        ORDER BY v.created_at DESC, v.version DESC LIMIT 1) AS version
FROM (SELECT DISTINCT request_id, received_at, model_name, model_stage FROM score_requests) r
"""
