"""Model selection and registry queries over the run log, the registry snapshot and the
scoring-request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators import selection as sel
from sparktab.operators.asof import asof_lookup
from sparktab.sources.runlog import read_or_empty
from sparktab.sources.tables import table
from sparktab.sources.workspace import run_folder

REGISTRY_SCHEMA = ("model_name string, version int, sweep_id bigint, run_id string, "
                   "val_auc double, promoted boolean, stage string")


def _winners(spark: SparkSession, data_dir: str) -> DataFrame:
    return sel.sweep_winners(sel.candidates(table(spark, data_dir, "runs")))


def candidate_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sweep candidate of any status, ranked inside its sweep by the selection rule."""
    ranked = sel.leaderboard(sel.candidates(table(spark, data_dir, "runs"), finished_only=False))
    return ranked.select("model_name", "sweep_id", "run_id", "algorithm", "candidate_order",
                         "val_auc", "val_f1", F.col("rank").cast("int").alias("rank"),
                         "is_winner")


def best_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sweep's winner among finished candidates: AUC, then F1, then earliest."""
    return _winners(spark, data_dir).select("model_name", "sweep_id", "run_id", "algorithm",
                                            "val_auc", "val_f1")


def algorithm_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each algorithm wins the sweeps where it has a measured candidate."""
    cands = sel.candidates(table(spark, data_dir, "runs"))
    entered = cands.filter(F.col("algorithm").isNotNull()).groupBy("algorithm").agg(
        F.count_distinct(F.when(F.col("val_auc").isNotNull(), F.col("sweep_id"))).alias("entered"))
    won = sel.sweep_winners(cands).groupBy("algorithm").agg(F.count(F.lit(1)).alias("won"))
    out = entered.join(won, "algorithm", "left").fillna(0, ["won"])
    return out.select("algorithm", "entered", "won",
                      F.try_divide(F.col("won"), F.col("entered")).alias("win_rate"))


def register_versions_job(spark: SparkSession, runs_path: str, versions_path: str,
                          model_name: str | None = None) -> DataFrame:
    """Replay the registry from a run log and overwrite the versions table at
    ``versions_path`` (one model, or all when ``model_name`` is None). The table is a pure
    function of the run log, so a rerun writes the same versions, never extra ones."""
    runs = spark.read.parquet(runs_path)
    if model_name is not None:
        runs = runs.filter(F.col("model_name") == model_name)
    versions = sel.versions_from_winners(sel.sweep_winners(sel.candidates(runs)))
    versions.write.mode("overwrite").parquet(versions_path)
    return read_or_empty(spark, versions_path, REGISTRY_SCHEMA)


def register_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions and stages of every model after replaying all sweeps through the gate."""
    out = f"{run_folder(spark, 'registry')}/versions"
    return register_versions_job(spark, f"{data_dir.rstrip('/')}/runs.parquet", out)


def model_quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model, winning AUC per sweep in order with the best so far."""
    return sel.quality_trend(_winners(spark, data_dir))


def incumbent_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest Production version of every registered model and its run's logged AUC."""
    return sel.incumbents(table(spark, data_dir, "model_versions"), table(spark, data_dir, "runs"))


def promotion_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each model's latest sweep winner should replace its Production version."""
    runs = table(spark, data_dir, "runs")
    challengers = sel.latest_sweep_winner(sel.sweep_winners(sel.candidates(runs)))
    incumbent = sel.incumbents(table(spark, data_dir, "model_versions"), runs)
    return sel.promotion_decisions(challengers, incumbent)


def registry_stage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: versions per stage and conflicts such as several Production versions."""
    v = table(spark, data_dir, "model_versions")
    st = F.lower("current_stage")
    out = v.groupBy("model_name").agg(
        F.count(F.lit(1)).alias("versions"), F.count_if(st == "production").alias("production"),
        F.count_if(st == "staging").alias("staging"), F.count_if(st == "archived").alias("archived"),
        F.count_if(st == "none").alias("unstaged"), F.max("version").alias("newest_version"))
    return out.select("model_name", "versions", "production", "staging", "archived", "unstaged",
                      (F.col("production") > 1).alias("conflict"), "newest_version")


def resolve_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered version and artifact that would serve each requested (model, stage).

    Requests are first reduced to one row per pair (partial+final count), so the join is
    between two small tables.
    """
    pairs = table(spark, data_dir, "score_requests").groupBy("model_name", "model_stage") \
        .agg(F.count(F.lit(1)).alias("requests"))
    newest = sel.newest_in_stage(table(spark, data_dir, "model_versions"))
    j = pairs.join(newest, (pairs.model_name == newest.model_name)
                   & (F.lower(pairs.model_stage) == newest._stage), "left")
    return j.select(pairs.model_name, pairs.model_stage, newest.version, newest.source,
                    pairs.requests)


def latest_version_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every request, the newest version of its model registered by its arrival."""
    reqs = table(spark, data_dir, "score_requests").select("request_id", "received_at",
                                                           "model_name")
    versions = table(spark, data_dir, "model_versions")
    looked = asof_lookup(reqs, "received_at", versions, "model_name", "created_at", "version")
    created = versions.groupBy("model_name", "version").agg(F.min("created_at").alias("created_at"))
    return looked.join(created, ["model_name", "version"], "left") \
        .select("request_id", "received_at", "model_name", "version", "created_at")


# Reference SQL (DuckDB) for the queries above.

_CANDIDATES_SQL = """
SELECT DISTINCT ON (run_id) run_id, model_name, sweep_id, algorithm, candidate_order, status,
       start_time, CASE WHEN isnan(val_auc) THEN NULL ELSE val_auc END AS val_auc,
       CASE WHEN isnan(val_f1) THEN NULL ELSE val_f1 END AS val_f1
FROM runs WHERE sweep_id IS NOT NULL {extra}
"""

_RANKED_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY sweep_id ORDER BY val_auc DESC NULLS LAST,
        val_f1 DESC NULLS LAST, candidate_order ASC NULLS LAST, run_id) AS INTEGER) AS rank
FROM ({cands})
"""

CANDIDATE_LEADERBOARD_SQL = """
SELECT model_name, sweep_id, run_id, algorithm, candidate_order, val_auc, val_f1, rank,
       rank = 1 AND val_auc IS NOT NULL AS is_winner
FROM (""" + _RANKED_SQL.format(cands=_CANDIDATES_SQL.format(extra="")) + ")"

_FINISHED_SQL = _CANDIDATES_SQL.format(extra="AND status = 'FINISHED'")

_WINNERS_SQL = """
SELECT r.*, s.sweep_start FROM (""" + _RANKED_SQL.format(cands=_FINISHED_SQL) + """) r
JOIN (SELECT sweep_id, min(start_time) AS sweep_start FROM (""" + _FINISHED_SQL + """)
      GROUP BY sweep_id) s USING (sweep_id)
WHERE rank = 1 AND val_auc IS NOT NULL
"""

BEST_CANDIDATE_SQL = ("SELECT model_name, sweep_id, run_id, algorithm, val_auc, val_f1 FROM ("
                      + _WINNERS_SQL + ")")

ALGORITHM_WIN_RATES_SQL = """
WITH c AS (SELECT * FROM (""" + _FINISHED_SQL + """) WHERE algorithm IS NOT NULL),
e AS (SELECT algorithm, COUNT(DISTINCT CASE WHEN val_auc IS NOT NULL THEN sweep_id END) AS entered
      FROM c GROUP BY algorithm),
w AS (SELECT algorithm, COUNT(*) AS won FROM (""" + _WINNERS_SQL + """) GROUP BY algorithm)
SELECT e.algorithm, e.entered, COALESCE(w.won, 0) AS won,
       CASE WHEN e.entered > 0 THEN COALESCE(w.won, 0) / e.entered END AS win_rate
FROM e LEFT JOIN w USING (algorithm)
"""

_SEQ_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY sweep_start, sweep_id)
              AS INTEGER) AS seq,
       max(val_auc) OVER (PARTITION BY model_name ORDER BY sweep_start, sweep_id
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
FROM (""" + _WINNERS_SQL + ")"

REGISTER_AND_PROMOTE_SQL = """
WITH v AS (SELECT *, before IS NULL OR val_auc > before AS promoted FROM (""" + _SEQ_SQL + """)),
l AS (SELECT model_name, max(seq) AS last FROM v WHERE promoted GROUP BY model_name)
SELECT model_name, seq AS version, sweep_id, run_id, val_auc, promoted,
       CASE WHEN NOT promoted THEN 'Staging' WHEN seq = l.last THEN 'Production'
            ELSE 'Archived' END AS stage
FROM v LEFT JOIN l USING (model_name)
"""

MODEL_QUALITY_TREND_SQL = """
SELECT model_name, seq, sweep_id, val_auc,
       CASE WHEN before IS NULL OR val_auc > before THEN val_auc ELSE before END AS best_so_far,
       before IS NULL OR val_auc > before AS improved
FROM (""" + _SEQ_SQL + ")"

INCUMBENT_AUC_SQL = """
WITH p AS (SELECT DISTINCT ON (model_name) model_name, version, run_id FROM model_versions
           WHERE lower(current_stage) = 'production'
           ORDER BY model_name, created_at DESC, version DESC),
r AS (SELECT DISTINCT ON (run_id) run_id,
             CASE WHEN isnan(val_auc) THEN NULL ELSE val_auc END AS val_auc FROM runs)
SELECT m.model_name, p.version, p.run_id, r.val_auc
FROM (SELECT DISTINCT model_name FROM model_versions) m
LEFT JOIN p USING (model_name) LEFT JOIN r ON p.run_id = r.run_id
"""

PROMOTION_GATE_SQL = """
WITH c AS (SELECT DISTINCT ON (model_name) model_name, sweep_id, run_id, val_auc
           FROM (""" + _WINNERS_SQL + """) ORDER BY model_name, sweep_start DESC, sweep_id DESC),
i AS (""" + INCUMBENT_AUC_SQL + """)
SELECT c.model_name, c.sweep_id, c.run_id, c.val_auc AS challenger_auc,
       i.val_auc AS incumbent_auc, i.val_auc IS NULL OR c.val_auc > i.val_auc AS promote
FROM c LEFT JOIN i USING (model_name)
"""

REGISTRY_STAGE_AUDIT_SQL = """
SELECT model_name, COUNT(*) AS versions,
       COUNT(*) FILTER (WHERE lower(current_stage) = 'production') AS production,
       COUNT(*) FILTER (WHERE lower(current_stage) = 'staging') AS staging,
       COUNT(*) FILTER (WHERE lower(current_stage) = 'archived') AS archived,
       COUNT(*) FILTER (WHERE lower(current_stage) = 'none') AS unstaged,
       COUNT(*) FILTER (WHERE lower(current_stage) = 'production') > 1 AS conflict,
       max(version) AS newest_version
FROM model_versions GROUP BY model_name
"""

RESOLVE_SERVING_MODEL_SQL = """
WITH p AS (SELECT model_name, model_stage, COUNT(*) AS requests FROM score_requests
           GROUP BY model_name, model_stage),
n AS (SELECT DISTINCT ON (model_name, lower(current_stage)) model_name,
             lower(current_stage) AS st, version, source
      FROM model_versions ORDER BY model_name, lower(current_stage), created_at DESC, version DESC)
SELECT p.model_name, p.model_stage, n.version, n.source, p.requests
FROM p LEFT JOIN n ON p.model_name = n.model_name AND lower(p.model_stage) = n.st
"""

LATEST_VERSION_ASOF_SQL = """
SELECT r.request_id, r.received_at, r.model_name, v.version, v.created_at
FROM score_requests r
LEFT JOIN LATERAL (SELECT version, created_at FROM model_versions m
                   WHERE m.model_name = r.model_name AND m.created_at <= r.received_at
                   ORDER BY version DESC LIMIT 1) v ON TRUE
"""
