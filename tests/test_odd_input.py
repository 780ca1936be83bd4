"""Request bodies, landed lines and CSV files that are easily misread; all made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sparktab.__main__ import main
from sparktab.operators.landing import split_fields
from sparktab.operators.requests import validate

BODY = ('{"Pclass":3,"Sex":0,"Age":22.0,"SibSp":1,"Parch":0,"Fare":7.25,"Embarked":0,'
        '"FamilySize":2,"IsAlone":0}')


@pytest.mark.parametrize("body, reason", [
    (BODY, None), (f"\n\t {BODY} \r\n", None), (BODY + BODY, "unparsable"),
    (f"{BODY},{BODY}", "unparsable"), (BODY + " and more }", "unparsable"),
    (BODY.replace('"', "'"), "unparsable"), (BODY.replace("7.25", "NaN"), "unparsable"),
    (f"[{BODY}]", "unparsable"), ("", "unparsable"), (None, "unparsable"), ("null", "unparsable"),
    (BODY[:-5], "unparsable"), ("{}", "missing"), (BODY.replace("7.25", "null"), "missing"),
    (BODY.replace("7.25", '"NaN"'), "type"), (BODY.replace("3", "3.0", 1), "type")])
def test_request_bodies(spark, body, reason):
    assert validate(spark.createDataFrame([(body,)], "body string")).first()["reason"] == reason


LONG = "x" * 100_000


@pytest.mark.parametrize("line, fields", [
    ('a,"b,c",', ["a", "b,c", ""]), ('"","a""b"', ["", 'a"b']), ('"a"b,c', ["ab", "c"]),
    ('a,"b,c', ["a", "b,c"]), (f'1,"{LONG}",2', ["1", LONG, "2"]),
    ('1,"' + '""' * 100_000 + '",2', ["1", '"' * 100_000, "2"]), (f'1,"{LONG},2', ["1", f"{LONG},2"])])
def test_fields_of_a_line(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(split_fields(F.col("line")))
    assert row.first()[0] == fields


def test_command_line_with_another_label_and_column_order(spark, sf_small, tmp_path):
    raw = spark.read.parquet(f"{sf_small}/passengers.parquet").withColumnRenamed("Survived", "Outcome")
    new = spark.read.parquet(f"{sf_small}/passengers_new.parquet")
    path = lambda name: str(tmp_path / name)
    raw.select(*reversed(raw.columns)).write.option("header", True).csv(path("raw"))
    new.select(*sorted(new.columns)).write.option("header", True).csv(path("new"))
    label = ["--label-col", "Outcome"]
    main(["preprocess", "--train-in", path("raw"), "--test-in", path("raw"), "--train-out",
          path("train"), "--test-out", path("test"), *label])
    assert "Outcome" in spark.read.option("header", True).csv(path("train")).columns
    assert "Outcome" not in spark.read.option("header", True).csv(path("test")).columns
    main(["train", "--in", path("train"), "--export", path("model"), "--metrics", path("metrics"),
          "--model-name", "made-up", *label])
    main(["evaluate", "--in", path("raw"), "--raw", "--model-dir", path("model"), "--out",
          path("labelled"), "--predictions", path("p1"), *label])
    assert spark.read.json(path("labelled")).first()["test_auc"] > 0.6
    main(["evaluate", "--in", path("new"), "--raw", "--model-dir", path("model"), "--out",
          path("unlabelled"), "--predictions", path("p2"), *label])
    assert spark.read.json(path("unlabelled")).first()["n_predictions"] == new.count()
