import pytest

from oracle import assert_same
from sparktab.plans import preprocess as pp

CASES = [
    (pp.featurize_passengers, pp.FEATURIZED_SQL),
    (pp.preprocess_datasets, pp.PREPROCESS_DATASETS_SQL),
    (pp.imputation_report, pp.IMPUTATION_REPORT_SQL),
    (pp.encoding_fallback_report, pp.ENCODING_FALLBACK_REPORT_SQL),
    (pp.keyed_split, pp.KEYED_SPLIT_SQL),
    (pp.split_label_balance, pp.SPLIT_LABEL_BALANCE_SQL),
    (pp.feature_scale_factors, pp.FEATURE_SCALE_FACTORS_SQL),
    (pp.scaled_features, pp.SCALED_FEATURES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), sql, odd_dir)


def test_random_split_is_disjoint_complete_and_near_80_20(spark, sf_mid):
    from pyspark.sql import functions as F

    df = pp.random_split(spark, sf_mid)
    n = spark.read.parquet(f"{sf_mid}/passengers.parquet").count()
    counts = {r["part"]: r["count"] for r in df.groupBy("part").count().collect()}
    assert sum(counts.values()) == n
    assert abs(counts["validation"] / n - 0.2) <= 1.2 / n ** 0.5
    again = {r["part"]: r["count"] for r in pp.random_split(spark, sf_mid)
             .groupBy("part").count().collect()}
    assert again == counts
    assert df.filter(~F.col("part").isin("train", "validation")).count() == 0
