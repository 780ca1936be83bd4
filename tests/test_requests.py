import json

import pytest

from oracle import assert_same
from sparktab.operators.requests import validate
from sparktab.plans import requests as rq

CASES = [(rq.parse_requests, rq.PARSE_REQUESTS_SQL),
         (rq.quarantine_requests, rq.QUARANTINE_REQUESTS_SQL),
         (rq.request_arrival_lag, rq.REQUEST_ARRIVAL_LAG_SQL)]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


# a made-up, well-formed scoring request; the cases below alter it
GOOD = {"Pclass": 3, "Sex": 1, "Age": 22.0, "SibSp": 1, "Parch": 0, "Fare": 7.25,
        "Embarked": 0, "FamilySize": 2, "IsAlone": 0}


def _with(**changes):
    rec = dict(GOOD)
    for k, v in changes.items():
        if v is KeyError:
            rec.pop(k)
        else:
            rec[k] = v
    return json.dumps(rec)


@pytest.mark.parametrize("body,reason", [
    (json.dumps(GOOD), None),
    (_with(extra="x"), None),
    (_with(Age=22), None),
    (_with(FamilySize=9), None),
    (json.dumps(GOOD, indent=2), None),
    (_with(Age=KeyError), "missing"),
    (_with(Sex=None), "missing"),
    (_with(Sex="male"), "type"),
    (_with(Pclass="3"), "type"),
    (_with(Pclass=3.0), "type"),
    (_with(Pclass=2 ** 40), "type"),
    (_with(Fare="7.25"), "type"),
    (_with(Fare="NaN"), "type"),
    (_with(IsAlone=True), "type"),
    ('{"Pclass":3,"Sex":1', "unparsable"),
    ("[" + json.dumps(GOOD) + "]", "unparsable"),
    *[(json.dumps(GOOD) + end, "unparsable") for end in
      ("]", "] trailing", "],[", "] x }", ",", ',{"end":"x"}', ',{"end":"x"}]', " {}")],
    ("", "unparsable"),
    (None, "unparsable"),
    ("null", "unparsable"),
])
def test_validation_reasons(spark, body, reason):
    df = spark.createDataFrame([(body,)], "body string")
    assert validate(df).first()["reason"] == reason
