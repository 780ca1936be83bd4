"""Challenging Production versions on the same held-out rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Row

from sparktab.operators.requests import FIELDS
from sparktab.plans import challenge
from sparktab.plans.challenge import production_aucs, register_challenger
from sparktab.plans.training import labelled_parts
from sparktab.sources.runlog import VERSION_KEY, VERSIONS_SCHEMA, append_rows, read_log


def area(scored) -> float | None:
    ups, downs = ([s for label, s in scored if label == side] for side in (1, 0))
    wins = sum((u > d) + (u == d) / 2 for u in ups for d in downs)
    return wins / (len(ups) * len(downs)) if ups and downs else None


def test_aucs_match_brute_force(spark, odd_dir):
    versions, weights = (spark.read.parquet(f"{odd_dir}/{t}.parquet")
                         for t in ("model_versions", "model_weights"))
    held_out = labelled_parts(spark.read.parquet(f"{odd_dir}/passengers.parquet")) \
        .where("part = 'validation'")
    rows = held_out.select("label", *FIELDS).collect()
    by_source = {w.source: w for w in weights.collect()}
    registered, want = versions.collect(), {}
    for model in {v.model_name for v in registered}:
        own = [v for v in registered if v.model_name == model]
        live = [v for v in own if str(v.current_stage).lower() == "production"]
        newest = max(live, key=lambda v: (v.created_at, v.version), default=None)
        w = by_source.get(newest and newest.source)
        scored = w and [(r.label, w.intercept + sum(r[f] * w[f"w_{f}"] for f in FIELDS)) for r in rows]
        want[model] = (newest and newest.version, max(v.version for v in own) + 1,
                       scored and area([s for s in scored if not math.isnan(s[1])]))
    found = {r.model_name: r for r in production_aucs(versions, weights, held_out).collect()}
    assert found.keys() == want.keys()
    for model, (version, following, auc) in want.items():
        assert (found[model].production_version, found[model].new_version) == (version, following)
        assert found[model].production_auc == (auc and pytest.approx(auc, abs=1e-6))
    assert any(auc for *_, auc in want.values())
    one_class = production_aucs(versions, weights, held_out.where("label = 1"))
    assert {r.production_auc for r in one_class.collect()} == {None}


def test_scores_of_all_models_are_not_written(spark, monkeypatch):
    written = []
    keep = challenge.materialize
    monkeypatch.setattr(challenge, "materialize", lambda df: written.append(keep(df)) or written[-1])
    monkeypatch.setattr(challenge, "ROWS_PER_BLOCK", 70, raising=False)
    held_out = spark.range(300).selectExpr(
        "int(id % 7 % 2) AS label", "double(id % 150) AS Age",
        *[f"double(id % {n}) AS {f}" for n, f in enumerate(FIELDS, 2) if f != "Age"])
    names = [f"m{n}" for n in range(20)]
    versions = spark.createDataFrame([(m, 1, m, "Production") for m in names],
                                     "model_name string, version int, source string, "
                                     "current_stage string").selectExpr("*", "now() AS created_at", "source AS run_id")
    weights = spark.createDataFrame(
        [(m, 0.5, *[float((n * k) % 5 - 2) for k in range(1, len(FIELDS) + 1)])
         for n, m in enumerate(names)], ["source", *challenge.WEIGHTS])
    rows, by_name = held_out.collect(), {w.source: w for w in weights.collect()}
    found = {r.model_name: r.production_auc
             for r in production_aucs(versions, weights, held_out).collect()}
    for m in names:
        w = by_name[m]
        assert found[m] == pytest.approx(area([(r.label, w.intercept + sum(
            r[f] * w[f"w_{f}"] for f in FIELDS)) for r in rows]), abs=1e-12)
    assert max(df.count() for df in written) <= len(rows)


@pytest.mark.parametrize("auc, promoted", [(0.8, {"beaten", "empty"}), (None, set())])
def test_only_a_greater_auc_is_promoted(spark, tmp_path, auc, promoted):
    registry = str(tmp_path / "registry")
    old = [(m, v, "old", stage) for m in ("beaten", "equal") for v, stage in
           ((1, "production"), (2, "Production"), (3, "Staging"))] + [("empty", 1, "old", "None")]
    append_rows(spark.createDataFrame(old, "model_name string, version int, run_id string, "
                                           "current_stage string"), registry, VERSIONS_SCHEMA)
    aucs = spark.createDataFrame([("beaten", 2, 0.7, 4), ("equal", 2, 0.8, 4), ("empty", None, None, 2)],
                                 "model_name string, production_version int, production_auc double, "
                                 "new_version int")
    decided = register_challenger(spark, registry, aucs, Row(run_id="new", val_auc=auc, model_path="p"))
    assert {r.model_name for r in decided.collect() if r.promote} == promoted
    stages = {(r.model_name, r.version): r.current_stage for r in
              read_log(spark, registry, VERSIONS_SCHEMA, VERSION_KEY).collect()}
    new = {m: "Production" if m in promoted else "Staging" for m in ("beaten", "equal", "empty")}
    was = {(m, v): "Archived" if m in promoted and stage.lower() == "production" else stage
           for m, v, _, stage in old}
    assert stages == was | {("beaten", 4): new["beaten"], ("equal", 4): new["equal"],
                            ("empty", 2): new["empty"]}
