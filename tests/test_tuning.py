"""Cross-validation folds, exact shuffling of columns, and serving that agrees with the batch."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sparktab.operators import models as mdl
from sparktab.operators.sampling import shuffled_columns
from sparktab.plans import training, tuning
from sparktab.sources.runlog import (RUN_KEY, RUNS_SCHEMA, VERSIONS_SCHEMA, append_rows, read_log)
from sparktab.sources.artifacts import save_model
from sparktab.spec import PASSENGERS
from sparktab.streaming import serve


@pytest.fixture(scope="module")
def parts(spark, sf_mid):
    return training.labelled_parts(spark.read.parquet(f"{sf_mid}/passengers.parquet")).persist()


@pytest.fixture(scope="module")
def logistic(parts):
    return mdl.fit(training.laid_out(parts.where("part = 'train'")), PASSENGERS.features,
                   mdl.logistic())


def test_a_passenger_is_in_one_fold(parts):
    folds = tuning.with_folds(parts.where("part = 'train'"), "PassengerId")
    assert folds.groupBy("PassengerId").agg(F.countDistinct("fold").alias("n")).where("n > 1") \
        .count() == 0
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 3 and min(sizes) > 0.85 * max(sizes)


def test_tuning_picks_by_folds_and_ignores_validation_rows(spark, sf_mid, scratch, monkeypatch):
    few = tuning.settings()[:2]
    monkeypatch.setattr(tuning, "settings", lambda seed: few)
    rows = spark.read.parquet(f"{sf_mid}/passengers.parquet")
    held_out = training.keyed_split(rows, "PassengerId").where("part = 'validation'").select(
        "PassengerId").distinct()
    # the same rows with the labels of the validation part turned round
    turned = rows.join(held_out.withColumn("out", F.lit(True)), "PassengerId", "left").withColumn(
        "Survived", F.when(F.col("out"), 1 - F.col("Survived")).otherwise(F.col("Survived")))
    rows.write.parquet(f"{scratch}/a.parquet")
    turned.drop("out").write.parquet(f"{scratch}/b.parquet")
    a, b = ([tuple(r) for r in tuning.tune_job(spark, f"{scratch}/{n}.parquet", f"{scratch}/{n}-m",
                                               f"{scratch}/{n}-runs").collect()] for n in "ab")
    assert [r[:2] for r in a] == [("LogReg", "reg=0"), ("LogReg", "reg=0.1")]
    assert [r[2] for r in a] == pytest.approx([r[2] for r in b], abs=1e-9)
    assert [r[3] for r in a] == [r[3] for r in b] and sum(r[3] for r in a) == 1
    best = next(r for r in a if r[3])
    assert best[2] == max(r[2] for r in a) and best[4] > 0.7
    assert next(r for r in b if r[3])[4] == pytest.approx(1 - best[4], abs=1e-6)
    logged = read_log(spark, f"{scratch}/a-runs", RUNS_SCHEMA, RUN_KEY).collect()
    assert sorted(r["val_auc"] for r in logged) == pytest.approx(sorted(r[2] for r in a))


def test_shuffling_moves_whole_values_of_one_column(spark):
    rows = [(i % 7, float(i), "x" if i % 3 else None, 5) for i in range(400)] + [(1, 2.0, "x", 5)] * 3
    df = spark.createDataFrame(rows, "a int, b double, c string, d int")
    found = shuffled_columns(df, ("a", "b", "d"), seed=1).collect()
    assert Counter(tuple(r)[1:] for r in found if r["shuffled"] is None) == Counter(rows)
    for name, at in (("a", 0), ("b", 1), ("d", 3)):
        mine = [tuple(r)[1:] for r in found if r["shuffled"] == name]
        assert Counter(r[at] for r in mine) == Counter(r[at] for r in rows)
        others = lambda r: r[:at] + r[at + 1:]
        assert Counter(map(others, mine)) == Counter(map(others, rows))
    moved = [tuple(r)[1:] for r in found if r["shuffled"] == "b"]
    assert sum(a == int(b) % 7 for a, b, _, _ in moved) < 120        # 57 expected by chance
    again = shuffled_columns(df.repartition(5).orderBy(F.rand(2)), ("a", "b", "d"), seed=1)
    assert Counter(map(tuple, again.collect())) == Counter(map(tuple, found))
    assert shuffled_columns(df.limit(0), ("a",)).count() == 0


def test_importance_finds_what_the_model_uses(logistic, parts):
    held_out = parts.where("part = 'validation'")
    found = {r["feature"]: r for r in tuning.importance(logistic, held_out).collect()}
    assert max(found, key=lambda f: found[f]["importance"]) == "Sex"
    assert found["Age"]["base_auc"] == pytest.approx(
        training.measure(mdl.score(logistic, held_out)).first()["val_auc"])
    same = tuning.importance(logistic, held_out.withColumn("Parch", F.lit(1))).collect()
    assert next(r for r in same if r["feature"] == "Parch")["importance"] == 0
    one_class = tuning.importance(logistic, held_out.where("label = 1")).first()
    assert tuple(one_class)[1:] == (None, None, None)


def test_served_passengers_agree_with_the_batch(spark, sf_small, odd_dir, scratch, logistic):
    save_model(logistic, f"{scratch}/model")
    append_rows(spark.createDataFrame([("m", 1, "r", "Production", None, f"{scratch}/model")],
                                      VERSIONS_SCHEMA), f"{scratch}/registry", VERSIONS_SCHEMA)
    new = spark.read.parquet(f"{odd_dir}/passengers_new.parquet")
    odd = new.limit(3).withColumn("Fare", F.lit(float("inf")))      # no JSON number
    rows = new.unionByName(odd).unionByName(new.limit(5))
    run = lambda: serve.serve_and_compare(rows, f"{scratch}/registry", "m", "production",
                                          f"{scratch}/out").collect()
    found = run()
    assert len(found) == rows.count()
    answered = [r for r in found if r["served_prediction"] is not None]
    assert len(found) - len(answered) == rows.where("abs(Fare) = 'inf' or abs(Age) = 'inf'").count() > 0
    assert all(r["served_prediction"] == r["batch_prediction"] for r in answered)
    assert Counter(map(tuple, run())) == Counter(map(tuple, found))     # nothing is served twice
