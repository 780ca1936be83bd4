"""Operator semantics on small rows built here, including odd values."""


import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sparktab.operators import metrics, selection
from sparktab.operators.features import featurize
from sparktab.operators.prefix import running_aggregates
from sparktab.operators.sampling import keyed_split
from sparktab.spec import PASSENGERS, raw_types

RAW = "PassengerId bigint, Pclass int, Sex string, Age double, SibSp int, Parch int, " \
      "Fare double, Embarked string, Survived int"


def test_featurize_cases(spark):
    # made-up passenger rows covering fills, case-sensitive codes and out-of-range values
    rows = [
        (1, 3, "male", 22.0, 1, 0, 7.25, "S", 0),
        (2, 1, "female", 38.0, 0, 0, 71.5, "C", 1),
        (3, None, None, None, None, None, None, None, None),
        (4, 2, "Male", float("nan"), None, 2, 0.0, "Q", 2),
        (5, 1, "male", 0.5, 3, 2, float("nan"), "c", 1),
        (6, 0, " male", -1.0, 0, 0, 0.0, "", 1),
    ]
    out = featurize(spark.createDataFrame(rows, RAW), PASSENGERS).orderBy("PassengerId").collect()
    got = [tuple(r)[1:10] for r in out]
    assert got == [
        (3, 1, 22.0, 1, 0, 7.25, 0, 2, 0),
        (1, 0, 38.0, 0, 0, 71.5, 1, 1, 1),
        (3, 0, 28.0, 0, 0, 14.0, 0, 1, 1),
        (2, 0, 28.0, 0, 2, 0.0, 2, 3, 0),
        (1, 1, 0.5, 3, 2, 14.0, 0, 6, 0),
        (0, 0, -1.0, 0, 0, 0.0, 0, 1, 1),
    ]
    assert [r["Survived"] for r in out] == [0, 1, None, 2, 1, 1]


def test_featurize_rejects_already_encoded_input(spark):
    df = spark.createDataFrame([(1, 3, 1, 22.0, 0, 0, 7.0, 0, 1)], RAW.replace(
        "Sex string", "Sex int").replace("Embarked string", "Embarked int"))
    with pytest.raises(TypeError):
        featurize(df, PASSENGERS)


def test_featurize_adds_no_shuffle(spark):
    df = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in raw_types().items()))
    plan = featurize(df, PASSENGERS)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan


@pytest.mark.parametrize("rows,expected", [
    ([(1, 1.0)] * 2 + [(0, 1.0), (1, 0.0)] + [(0, 0.0)] * 4, 2 / 3),
    ([(1, 0.0), (0, 0.0)], 0.0),
    ([(1, 1.0), (None, 1.0), (2, 1.0)], 1.0),
    ([], 0.0),
])
def test_positive_class_f1(spark, rows, expected):
    df = spark.createDataFrame(rows, "label int, prediction double")
    assert metrics.f1(df).first()["f1"] == pytest.approx(expected)


@pytest.mark.parametrize("rows,expected", [
    ([(1, .9), (1, .6), (0, .6), (1, .4), (0, .3), (0, .1)], 5 / 6),
    ([(1, .5), (0, .5)], 0.5),
    ([(1, .5), (1, .7)], None),
    ([], None),
])
def test_exact_auc(spark, rows, expected):
    df = spark.createDataFrame(rows, "label int, score double")
    got = metrics.roc_auc(df, "label", "score").first()["auc"]
    assert got == (pytest.approx(expected) if expected is not None else None)


def brute_auc(rows):
    pos = [s for l, s in rows if l == 1]
    neg = [s for l, s in rows if l == 0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


labelled_scores = st.lists(st.tuples(st.sampled_from([0, 1, None, 2]),
                                     st.integers(-5, 5).map(float)), max_size=40)


@settings(max_examples=8, deadline=None)
@given(labelled_scores)
def test_auc_matches_pairwise_count_and_ignores_monotone_maps(spark, rows):
    df = spark.createDataFrame(rows, "label int, score double")
    want = brute_auc(rows)
    got = metrics.roc_auc(df, "label", "score").first()["auc"]
    shifted = metrics.roc_auc(df, "label", F.exp(F.col("score")) * 3 + 1).first()["auc"]
    binned = metrics.roc_auc_binned(df, "label", "score", num_bins=1000).first()["auc"]
    for value in (got, shifted, binned):
        assert (value is None) if want is None else value == pytest.approx(want)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 30),
                          st.integers(-3, 9)), max_size=50, unique_by=lambda t: (t[0], t[1])))
def test_running_aggregates_equal_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k string, x int, v int")
    out = running_aggregates(df, ["k"], ["x"], {"s": ("sum", "v"), "m": ("max", "v")},
                             inclusive=False, slices=4)
    got = {(r["k"], r["x"]): (r["s"], r["m"]) for r in out.collect()}
    for k, x, _v in rows:
        before = [v for k2, x2, v in rows if k2 == k and x2 < x]
        assert got[(k, x)] == (sum(before), max(before) if before else None)


def test_keyed_split_ignores_layout(spark):
    df = spark.range(0, 2000).withColumnRenamed("id", "PassengerId")
    a = keyed_split(df, "PassengerId").collect()
    b = keyed_split(df.repartition(7).orderBy(F.rand(3)), "PassengerId").collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    share = sum(r["part"] == "train" for r in a) / len(a)
    assert abs(share - 0.8) < 0.05


CANDS = "model_name string, sweep_id bigint, run_id string, algorithm string, " \
        "candidate_order int, status string, start_time timestamp, val_auc double, val_f1 double"


def _sweep(spark, metrics_list, sweep=1, model="m"):
    """Made-up finished candidates of one sweep with the given (auc, f1) pairs."""
    import datetime as dt
    t0 = dt.datetime(2026, 1, sweep)
    rows = [(model, sweep, f"r{sweep}-{i}", f"A{i}", i, "FINISHED", t0, auc, f1)
            for i, (auc, f1) in enumerate(metrics_list, start=1)]
    return spark.createDataFrame(rows, CANDS)


@pytest.mark.parametrize("cands,winner", [
    ([(.80, .90), (.85, .60), (.82, .95)], 2),
    ([(.85, .60), (.85, .70), (.80, .90)], 2),
    ([(.85, .70), (.85, .70), (.85, .70)], 1),
    ([(float("nan"), .9), (.5, None), (None, .99)], 2),
])
def test_sweep_winner(spark, cands, winner):
    w = selection.sweep_winners(selection.candidates(_sweep(spark, cands))).collect()
    assert [r["candidate_order"] for r in w] == [winner]


def test_promotion_sequence(spark):
    sweeps = None
    for i, auc in enumerate([0.80, 0.80, 0.85, 0.82], start=1):
        s = _sweep(spark, [(auc, 0.5)], sweep=i)
        sweeps = s if sweeps is None else sweeps.unionByName(s)
    v = selection.versions_from_winners(selection.sweep_winners(selection.candidates(sweeps)))
    got = [(r["version"], r["promoted"], r["stage"]) for r in v.orderBy("version").collect()]
    assert got == [(1, True, "Archived"), (2, False, "Staging"), (3, True, "Production"),
                   (4, False, "Staging")]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(0, 6).map(lambda x: x / 10), min_size=1, max_size=12))
def test_window_promotion_equals_sequential_replay(spark, aucs):
    sweeps = None
    for i, auc in enumerate(aucs, start=1):
        s = _sweep(spark, [(auc, 0.5)], sweep=i)
        sweeps = s if sweeps is None else sweeps.unionByName(s)
    v = selection.versions_from_winners(selection.sweep_winners(selection.candidates(sweeps)))
    got = [(r["promoted"], r["stage"]) for r in v.orderBy("version").collect()]
    # replay the gate one version at a time against the current Production version
    stages, prod_auc = [], None
    for auc in aucs:
        promote = prod_auc is None or auc > prod_auc
        if promote:
            stages = ["Archived" if s == "Production" else s for s in stages]
            prod_auc = auc
        stages.append("Production" if promote else "Staging")
    assert [s for _, s in got] == stages


def test_operators_are_schema_generic(spark, sf_small):
    from sparktab.spec import FeatureSpec

    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    labels = spark.read.parquet(f"{sf_small}/labels.parquet")
    spec = FeatureSpec(id_col="doc_id", label_col="quality", binary={"lang": ("en", "de")},
                       ordinal={"source": (("src0", 0), ("src1", 1))}, ordinal_default=2,
                       fills={"n_chars": 0}, features=("lang", "source", "n_chars"),
                       categorical=("lang", "source"))
    table = docs.join(labels, "doc_id")
    feats = keyed_split(featurize(table, spec), "doc_id")
    assert feats.columns == ["doc_id", "lang", "source", "n_chars", "quality", "part"]
    assert feats.count() == table.count()
    auc = metrics.roc_auc(feats, "quality", "n_chars").first()
    brute = brute_auc([(r["quality"], r["n_chars"]) for r in feats.collect()])
    assert auc["auc"] == pytest.approx(brute)


def test_scale_settings():
    from sparktab.session import scale_settings, shuffle_partitions

    assert shuffle_partitions(0, 8) == 16
    assert shuffle_partitions(10 * 1024 ** 4, 4000) == 81920
    s = scale_settings(10 * 1024 ** 3, 100)
    assert s["spark.sql.shuffle.partitions"] == "200"
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_null_keys_keep_their_rows(spark):
    # made-up scores where one group has no key
    rows = [(None, 1, 0.9), (None, 0, 0.1), ("r", 1, 0.2), ("r", 0, 0.8), (None, 1, 0.5)]
    df = spark.createDataFrame(rows, "run string, label int, score double")
    got = {r["run"]: (r["positives"], r["negatives"], r["auc"])
           for r in metrics.roc_auc(df, "label", "score", ("run",)).collect()}
    assert got == {None: (2, 1, 1.0), "r": (1, 1, 0.0)}
    binned = {r["run"]: r["auc"]
              for r in metrics.roc_auc_binned(df, "label", "score", ("run",)).collect()}
    assert binned == {None: 1.0, "r": 0.0}


def test_split_dispatches_on_key(spark):
    from sparktab.operators.sampling import split

    df = spark.range(0, 500).withColumnRenamed("id", "PassengerId")
    keyed = split(df, (0.8, 0.2), 42, key="PassengerId")
    assert sorted(map(tuple, keyed.collect())) == \
        sorted(map(tuple, keyed_split(df, "PassengerId").collect()))
    parts = split(df, (0.8, 0.2), 42).groupBy("part").count().collect()
    assert sum(r["count"] for r in parts) == 500


def test_gate_never_promotes_a_missing_challenger_auc(spark):
    # made-up challengers against made-up incumbents
    ch = spark.createDataFrame([("a", 1, "r1", None), ("b", 2, "r2", float("nan")),
                                ("c", 3, "r3", 0.8), ("d", 4, "r4", 0.8), ("e", 5, "r5", 0.7)],
                               "model_name string, sweep_id bigint, run_id string, val_auc double")
    inc = spark.createDataFrame([("a", None), ("b", None), ("c", 0.8), ("e", 0.6)],
                                "model_name string, val_auc double")
    got = {r["model_name"]: r["promote"] for r in selection.promotion_decisions(ch, inc).collect()}
    assert got == {"a": False, "b": False, "c": False, "d": True, "e": True}
