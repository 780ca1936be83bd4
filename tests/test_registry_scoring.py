"""Requests answered by the version that served them."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from oracle import duck
from sparktab.operators.requests import valid_requests
from sparktab.plans import scoring


def test_versions_equal_a_search_per_request(spark, sf_small):
    _, rows = duck(scoring.SERVING_VERSION_SQL, sf_small)
    want = {(r[0], r[1].replace(tzinfo=None), r[2], r[3]): r[4] for r in rows}
    found = scoring.score_with_registry_models(spark, sf_small).collect()
    valid = valid_requests(spark.read.parquet(f"{sf_small}/score_requests.parquet"))
    assert len(found) == valid.count() > 0
    assert all(want[r.request_id, r.received_at, r.model_name, r.model_stage] == r.version for r in found)
    answered = [r for r in found if r.prediction is not None]
    assert answered and all((r.probability > 0.5) == (r.prediction == 1) for r in answered)


def test_periods_equal_a_search_at_every_time():
    draw = random.Random(1)
    for _ in range(200):
        stays = [(a := draw.randint(0, 20), draw.choice([None, a + draw.randint(0, 9)]), (draw.randint(0, 5), i), i)
                 for i in range(draw.randint(0, 8))]
        periods = list(scoring.newest_at_each_time(stays))
        for t in range(32):
            here = [(rank, v) for a, b, rank, v in stays if a <= t and (b is None or t < b)]
            found = [v for a, b, v in periods if a <= t and (b is None or t < b)]
            assert found == ([max(here)[1]] if here else [])


def test_the_request_log_is_scanned_once(spark, sf_small):
    plan = scoring.score_with_registry_models(spark, sf_small)._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("body#") and plan.toString().count("request_id#") > 0
    leaves = [plan.collectLeaves().apply(i).toString() for i in range(plan.collectLeaves().size())]
    assert sum("body#" in leaf for leaf in leaves) == 1


def test_staged_versions_equal_scoring_each_request_twice(spark, odd_dir):
    names = ("score_requests", "model_versions", "model_weights")
    requests, versions, weights = (spark.read.parquet(f"{odd_dir}/{n}.parquet") for n in names)
    # one model loses the weights of its Staging version
    staged = {}
    for v in sorted(versions.collect(), key=lambda v: (v.created_at, v.version)):
        staged[v.model_name, v.current_stage.lower()] = v
    lost = next(v.source for (m, s), v in sorted(staged.items())
                if s == "staging" and (m, "production") in staged)
    weights = weights.where(F.col("source") != lost)
    known = {w.source: w for w in weights.collect()}
    asked = valid_requests(requests).collect()

    def survived(version, request):
        w = known[version.source]
        return w.intercept + sum(w[f"w_{f}"] * request[f] for f in scoring.FIELDS) > 0

    want = set()
    for model in {m for m, _ in staged}:
        pair = [staged.get((model, s)) for s in ("production", "staging")]
        if None in pair:
            continue
        mine = [r for r in asked if r.model_name == model]
        said = [[survived(v, r) for r in mine] if v.source in known else None for v in pair]
        want.add((model, pair[0].version, pair[1].version, len(mine),
                  *[None if s is None else sum(s) for s in said],
                  None if None in said else sum(a != b for a, b in zip(*said))))
    found = scoring.compare_stages(requests, versions, weights)
    assert {tuple(r) for r in found.collect()} == want and any(None in r for r in want)
