"""Trees fitted on weighted rows: nothing is lost, and more rows do not mean more work."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from sparktab.operators import binning
from sparktab.operators import models as mdl
from sparktab.plans import training
from sparktab.spec import FeatureSpec

FEATURES = FeatureSpec(id_col=None, label_col="label", features=("a", "b"))


def made_up(spark, rows, values=None):
    """Rows whose label depends on ``a`` and ``b``; ``b`` has ``values`` different values or no two
    alike."""
    b = F.rand(2) if values is None else F.floor(F.rand(2) * values) / values
    return spark.range(0, rows, 1, 4).select(
        F.floor(F.rand(1) * 3).cast("int").alias("a"), b.alias("b")).withColumn(
        "label", (F.col("a") * 0.3 + F.col("b") + F.rand(3) > 0.9).cast("double")).persist()


def chances(model, rows):
    return [r[0] for r in mdl.score(model, rows).orderBy("a", "b", "label").select(
        mdl.class1("probability")).collect()]


def test_boosted_trees_are_those_of_the_single_rows(spark, monkeypatch):
    rows = made_up(spark, 3000, values=20)
    single = mdl.fit(rows, ("a", "b"), mdl.boosted(rounds=4, max_depth=3))
    monkeypatch.setattr(mdl, "MANY_ROWS", 500)
    weighted = mdl.fit(rows, ("a", "b"), mdl.boosted(rounds=4, max_depth=3))
    assert chances(weighted, rows) == pytest.approx(chances(single, rows), abs=1e-9)


def test_every_row_counts_and_stays_on_its_side_of_each_border(spark, monkeypatch):
    monkeypatch.setattr(mdl, "MANY_ROWS", 500)
    rows = made_up(spark, 5000)
    scaler = mdl.fit_scaler(mdl.assembler(("a", "b")).transform(rows))
    joined = mdl.tree_rows(rows, ("a", "b"), scaler)
    assert joined.count() <= 3 * mdl.BINS * 2
    total = joined.agg(F.sum(binning.WEIGHT), F.sum(F.col("label") * F.col(binning.WEIGHT))).first()
    assert tuple(total) == tuple(rows.agg(F.count("*"), F.sum("label")).first())
    shares = binning.in_shares(joined, 500)
    assert 500 <= shares.count() <= 500 + joined.count()
    assert shares.agg(F.sum(binning.WEIGHT)).first()[0] == pytest.approx(5000)
    values = sorted(r[0] for r in joined.select(vector_to_array("features")[1]).distinct().collect())
    assert len(values) == mdl.BINS
    borders = [(low + high) / 2 for low, high in zip(values, values[1:])]
    side = lambda c: F.array(*[F.col(c) <= border for border in borders])
    scaled = scaler.transform(mdl.assembler(("a", "b")).transform(rows)).select(
        vector_to_array("features")[1].alias("x")).withColumn("near", binning.nearest("x", values))
    assert scaled.where(side("x") != side("near")).count() == 0


def test_more_rows_give_trees_no_more_to_do(spark, monkeypatch):
    few, many = made_up(spark, 4000), made_up(spark, 40000)
    names = [("RandomForest", mdl.forest(num_trees=10, max_depth=4)),
             ("GBT", mdl.boosted(rounds=5, max_depth=3))]
    single = [r["val_auc"] for r in training.sweep(many, few, names, FEATURES)]
    monkeypatch.setattr(mdl, "MANY_ROWS", 2000)
    seen = []
    real = mdl.tree_rows
    monkeypatch.setattr(mdl, "tree_rows", lambda *a: seen.append(real(*a)) or seen[-1])
    joined = [r["val_auc"] for r in training.sweep(many, few, names, FEATURES)]
    assert len(seen) == 1 and seen[0].count() <= 3 * mdl.BINS * 2
    # the more alike its trees are, the fewer different chances a forest gives: it may only gain
    assert joined[0] > single[0] - 0.01 and joined[1] == pytest.approx(single[1], abs=0.01)
