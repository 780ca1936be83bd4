import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from oracle import assert_same, count_reads
from sparktab.operators import drift
from sparktab.operators.features import featurize
from sparktab.operators.landing import accepted_rows, checked_lines
from sparktab.plans import drift as dp
from sparktab.spec import PASSENGERS

CASES = [
    (dp.detect_passenger_drift, dp.DETECT_DRIFT_SQL),
    (dp.serving_drift_psi, dp.SERVING_DRIFT_PSI_SQL),
    (dp.serving_drift_ks, dp.SERVING_DRIFT_KS_SQL),
    (dp.daily_serving_drift, dp.DAILY_SERVING_DRIFT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_psi_of_categories(spark):
    base = spark.createDataFrame([("a",), ("a",), ("b",), ("b",)], "c string")
    new = spark.createDataFrame([("a",), ("b",), ("b",), ("b",)], "c string")
    enc = lambda df: df.selectExpr("CASE c WHEN 'a' THEN 0 ELSE 1 END AS c")
    row = drift.psi(enc(base), enc(new), ["c"], ["c"]).first()
    assert row["statistic"] == pytest.approx(0.274653, abs=1e-6)
    assert row["drifted"]


def test_ks_of_shifted_sample(spark):
    base = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,)], "x double")
    new = spark.createDataFrame([(3.0,), (4.0,), (5.0,), (6.0,)], "x double")
    row = drift.ks(base, new, ["x"]).first()
    assert row["statistic"] == pytest.approx(0.5)
    assert row["drifted"]


def test_identical_samples_do_not_drift(spark):
    df = spark.createDataFrame([(float(i % 7), i % 3) for i in range(50)], "x double, c int")
    for out in (drift.psi(df, df, ["x", "c"], ["c"]), drift.ks(df, df, ["x", "c"])):
        assert {r["statistic"] for r in out.collect()} == {0.0}


def test_streamed_daily_drift_matches_reference_sql(spark, odd_dir):
    from sparktab.streaming.drift import daily_serving_drift_stream

    assert_same(daily_serving_drift_stream(spark, odd_dir), dp.DAILY_SERVING_DRIFT_SQL, odd_dir)


def test_drift_reads_each_sample_once(spark):
    df = spark.createDataFrame([(float(i % 7), i % 3) for i in range(50)], "x double, c int")
    base, base_reads = count_reads(df, "x")
    new, new_reads = count_reads(df, "x")
    dp.detect_drift(base, new, ["x", "c"], ["c"]).collect()
    assert (base_reads.value, new_reads.value) == (50, 50)


samples = st.lists(st.integers(-3, 6).map(float), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None)
@given(samples, samples)
def test_ks_equals_largest_cdf_gap(spark, base_values, new_values):
    # made-up samples of one feature
    base = spark.createDataFrame([(v,) for v in base_values], "x double")
    new = spark.createDataFrame([(v,) for v in new_values], "x double")
    points = sorted(set(base_values) | set(new_values))
    want = max(abs(sum(b <= p for b in base_values) / len(base_values)
                   - sum(n <= p for n in new_values) / len(new_values)) for p in points)
    assert drift.ks(base, new, ["x"]).first()["statistic"] == pytest.approx(want)


def test_a_saved_profile_gives_the_drift_of_the_table(spark, odd_dir, scratch):
    files = spark.read.parquet(f"{odd_dir}/raw_files.parquet")
    base = dp._base(spark, odd_dir)
    parts = [base.where("Age < 30 and Pclass < 3"), base.where("not (Age < 30 and Pclass < 3)")]
    for n, part in enumerate(parts):
        dp.save_profile(part, f"{scratch}/{n}")
    merged = drift.merge_profiles(*[spark.read.parquet(f"{scratch}/{n}") for n in (1, 0)])
    key = lambda r: (r["feature"], r["method"])
    found = {(r["path"], *key(r)): r for r in dp.check_files(files, merged).collect()}
    rows = accepted_rows(checked_lines(files)).persist()
    sizes = {r["path"]: r["count"] for r in rows.groupBy("path").count().collect()}
    assert len(found) == len(sizes) * 18
    for path in sorted(sizes)[:3]:
        new = featurize(rows.where(F.col("path") == path), PASSENGERS, keep_label=False)
        for want in dp.detect_drift(base, new).collect():
            got = found[path, *key(want)]
            assert got["statistic"] == pytest.approx(want["statistic"], abs=1e-9)
            assert (got["new_rows"], got["drifted"]) == (sizes[path], want["drifted"])
