"""Preprocessing: raw passenger rows to model features, the split, and their reports.

All of it is narrow projection or single-pass aggregation over the passenger tables: the
featurized table is produced inside the scan's codegen stage with no shuffle, and the
reports add one partial+final aggregate each.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.operators.features import encoding_fallback_report as fallback_report
from sparktab.operators.features import featurize
from sparktab.operators.features import imputation_report as fill_report
from sparktab.operators.sampling import keyed_split as keyed
from sparktab.operators.sampling import random_split as seeded_split
from sparktab.sources.csv import read_csv, write_csv
from sparktab.sources.tables import table
from sparktab.sources.workspace import run_folder
from sparktab.spec import PASSENGERS, FeatureSpec, raw_types

FEATURE_TYPES = {"Pclass": "int", "Sex": "int", "Age": "double", "SibSp": "int",
                 "Parch": "int", "Fare": "double", "Embarked": "int", "FamilySize": "int",
                 "IsAlone": "int"}


def read_raw(spark: SparkSession, path: str, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """Raw passenger rows from headed CSV or Parquet, with the label if the data has it."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_csv(spark, path, raw_types(spec.label_col))


def prepare(spark: SparkSession, train_in: str, score_in: str, train_out: str, score_out: str,
            label_col: str = "Survived", spec: FeatureSpec = PASSENGERS,
            keep_score_label: bool = False) -> None:
    """The preprocessing job: featurize the training and scoring inputs with one recipe and
    overwrite two headed CSV folders, the training one with its label, the scoring one
    without, unless it is to be tested on (``keep_score_label``)."""
    spec = replace(spec, label_col=label_col)
    train = featurize(read_raw(spark, train_in, spec), spec, keep_label=True)
    score = featurize(read_raw(spark, score_in, spec), spec, keep_label=keep_score_label)
    write_csv(train, train_out)
    write_csv(score, score_out)


def read_processed(spark: SparkSession, path: str, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """A dataset written by ``prepare``, with the label if it has one."""
    types = {spec.id_col: "bigint", **{c: FEATURE_TYPES[c] for c in spec.features}}
    return read_csv(spark, path, types | ({spec.label_col: "int"} if spec.label_col else {}))


def featurize_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled raw passengers as the nine-feature training table with the label."""
    return featurize(table(spark, data_dir, "passengers"), PASSENGERS, keep_label=True)


def preprocess_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job on both passenger tables; return the two written datasets
    stacked, with ``dataset`` 'train' or 'score'."""
    out = run_folder(spark, "preprocess")
    prepare(spark, f"{data_dir.rstrip('/')}/passengers.parquet",
            f"{data_dir.rstrip('/')}/passengers_new.parquet", f"{out}/train_csv",
            f"{out}/score_csv")
    train = read_processed(spark, f"{out}/train_csv")
    score = read_processed(spark, f"{out}/score_csv") \
        .withColumn("Survived", F.lit(None).cast("int"))
    return (train.withColumn("dataset", F.lit("train"))
                 .unionByName(score.withColumn("dataset", F.lit("score")))
                 .select("dataset", *train.columns))


def _both(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {"train": table(spark, data_dir, "passengers"),
            "score": table(spark, data_dir, "passengers_new")}


def imputation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows of each dataset get each numeric default, split into NULL and NaN."""
    return fill_report(_both(spark, data_dir), PASSENGERS)


def encoding_fallback_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw category values that the fixed encodings silently map to code 0."""
    return fallback_report(_both(spark, data_dir), PASSENGERS)


def keyed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible 80/20 part of every passenger row, keyed on the id."""
    return keyed(table(spark, data_dir, "passengers").select("PassengerId"), "PassengerId")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded random 80/20 split of the passenger rows (layout dependent)."""
    return seeded_split(table(spark, data_dir, "passengers").select("PassengerId"), (0.8, 0.2), 42)


def split_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and labels per part of the keyed split."""
    parts = keyed(table(spark, data_dir, "passengers"), "PassengerId")
    s = F.col("Survived")
    out = parts.groupBy("part").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(s == 1).alias("positives"),
        F.count_if(s == 0).alias("negatives"),
        F.count_if(s.isNull() | ~s.isin(0, 1)).alias("unusable"))
    rate = F.try_divide(F.col("positives"), F.col("positives") + F.col("negatives"))
    return out.withColumn("positive_rate", rate)


def training_rows(passengers: DataFrame, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """Featurized rows with a 0/1 label, tagged with their keyed part."""
    feats = featurize(passengers, spec, keep_label=True)
    return keyed(feats.filter(F.col(spec.label_col).isin(0, 1)), spec.id_col)


def scale_factors(train: DataFrame, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """One row per feature: position, name, sample standard deviation over ``train``."""
    stats = train.agg(*[F.stddev_samp(c).alias(c) for c in spec.features])
    return stats.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("feature"),
                 F.col(c).cast("double").alias("stddev"))
        for i, c in enumerate(spec.features)])))


def feature_scale_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-variance scaler fitted on the training part: each feature's sample stddev."""
    rows = training_rows(table(spark, data_dir, "passengers"))
    return scale_factors(rows.filter(F.col("part") == "train"))


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every featurized row's nine features as one array, divided by the training stddev.

    The one-row table of deviations is broadcast (its size is fixed by the feature count).
    """
    spec = PASSENGERS
    passengers = table(spark, data_dir, "passengers")
    train = training_rows(passengers).filter(F.col("part") == "train")
    stats = train.agg(*[F.stddev_samp(c).alias(f"_sd_{c}") for c in spec.features])
    rows = keyed(featurize(passengers, spec, keep_label=True), spec.id_col)
    joined = rows.crossJoin(F.broadcast(stats))
    vec = F.array(*[
        F.when(F.col(f"_sd_{c}") > 0, F.col(c) / F.col(f"_sd_{c}")).otherwise(F.lit(0.0))
        for c in spec.features])
    return joined.select(spec.id_col, "part", vec.alias("features"), spec.label_col)


# Reference SQL (DuckDB) for the queries above.

FEATURIZE_PASSENGERS_SQL = """
WITH f AS (
  SELECT PassengerId, Survived,
         COALESCE(Pclass, 3) AS Pclass,
         CASE WHEN Sex = 'male' THEN 1 ELSE 0 END AS Sex,
         CASE WHEN Age IS NULL OR isnan(Age) THEN 28.0 ELSE Age END AS Age,
         COALESCE(SibSp, 0) AS SibSp, COALESCE(Parch, 0) AS Parch,
         CASE WHEN Fare IS NULL OR isnan(Fare) THEN 14.0 ELSE Fare END AS Fare,
         CASE Embarked WHEN 'S' THEN 0 WHEN 'C' THEN 1 WHEN 'Q' THEN 2 ELSE 0 END AS Embarked
  FROM {table})
SELECT PassengerId, Pclass, Sex, Age, SibSp, Parch, Fare, Embarked,
       SibSp + Parch + 1 AS FamilySize,
       CASE WHEN SibSp + Parch + 1 = 1 THEN 1 ELSE 0 END AS IsAlone, Survived
FROM f
"""

FEATURIZED_SQL = FEATURIZE_PASSENGERS_SQL.format(table="passengers")

PREPROCESS_DATASETS_SQL = """
SELECT 'train' AS dataset, * FROM (""" + FEATURIZED_SQL + """)
UNION ALL
SELECT 'score' AS dataset, * REPLACE (CAST(NULL AS INTEGER) AS Survived)
FROM (""" + FEATURIZE_PASSENGERS_SQL.format(
    table="(SELECT *, CAST(NULL AS INTEGER) AS Survived FROM passengers_new)") + """)
"""

IMPUTATION_REPORT_SQL = """
WITH t AS (SELECT 'train' AS dataset, Pclass, Age, SibSp, Parch, Fare FROM passengers
           UNION ALL
           SELECT 'score', Pclass, Age, SibSp, Parch, Fare FROM passengers_new),
c AS (
  SELECT dataset, 'Pclass' AS "column", COUNT(*) AS rows, COUNT(*) FILTER (WHERE Pclass IS NULL) AS nulls, 0 AS nans, '3' AS "default" FROM t GROUP BY dataset
  UNION ALL SELECT dataset, 'Age', COUNT(*), COUNT(*) FILTER (WHERE Age IS NULL), COUNT(*) FILTER (WHERE isnan(Age)), '28.0' FROM t GROUP BY dataset
  UNION ALL SELECT dataset, 'SibSp', COUNT(*), COUNT(*) FILTER (WHERE SibSp IS NULL), 0, '0' FROM t GROUP BY dataset
  UNION ALL SELECT dataset, 'Parch', COUNT(*), COUNT(*) FILTER (WHERE Parch IS NULL), 0, '0' FROM t GROUP BY dataset
  UNION ALL SELECT dataset, 'Fare', COUNT(*), COUNT(*) FILTER (WHERE Fare IS NULL), COUNT(*) FILTER (WHERE isnan(Fare)), '14.0' FROM t GROUP BY dataset)
SELECT dataset, "column", rows, nulls, CAST(nans AS BIGINT) AS nans,
       CAST(nulls + nans AS BIGINT) AS filled, "default"
FROM c
"""

ENCODING_FALLBACK_REPORT_SQL = """
WITH t AS (SELECT 'train' AS dataset, Sex, Embarked FROM passengers
           UNION ALL SELECT 'score', Sex, Embarked FROM passengers_new)
SELECT dataset, 'Sex' AS "column", Sex AS raw_value, COUNT(*) AS rows FROM t
WHERE Sex IS NULL OR Sex NOT IN ('male', 'female') GROUP BY dataset, Sex
UNION ALL
SELECT dataset, 'Embarked', Embarked, COUNT(*) FROM t
WHERE Embarked IS NULL OR Embarked NOT IN ('S', 'C', 'Q') GROUP BY dataset, Embarked
"""

KEYED_PART_SQL = ("CASE WHEN substr(md5('42:' || CAST(PassengerId AS VARCHAR)), 1, 8) "
                  "< 'cccccccd' THEN 'train' ELSE 'validation' END")

KEYED_SPLIT_SQL = f"SELECT PassengerId, {KEYED_PART_SQL} AS part FROM passengers"

SPLIT_LABEL_BALANCE_SQL = f"""
SELECT part, COUNT(*) AS rows, COUNT(*) FILTER (WHERE Survived = 1) AS positives,
       COUNT(*) FILTER (WHERE Survived = 0) AS negatives,
       COUNT(*) FILTER (WHERE Survived IS NULL OR Survived NOT IN (0, 1)) AS unusable,
       CASE WHEN COUNT(*) FILTER (WHERE Survived IN (0, 1)) > 0
            THEN COUNT(*) FILTER (WHERE Survived = 1)
                 / COUNT(*) FILTER (WHERE Survived IN (0, 1)) END AS positive_rate
FROM (SELECT *, {KEYED_PART_SQL} AS part FROM passengers) GROUP BY part
"""

_TRAIN_FEATURES_SQL = f"""
SELECT * FROM ({FEATURIZED_SQL}) WHERE Survived IN (0, 1) AND {KEYED_PART_SQL} = 'train'
"""

FEATURE_SCALE_FACTORS_SQL = f"""
WITH s AS (SELECT stddev_samp(Pclass) a1, stddev_samp(Sex) a2, stddev_samp(Age) a3,
                  stddev_samp(SibSp) a4, stddev_samp(Parch) a5, stddev_samp(Fare) a6,
                  stddev_samp(Embarked) a7, stddev_samp(FamilySize) a8,
                  stddev_samp(IsAlone) a9 FROM ({_TRAIN_FEATURES_SQL}))
SELECT * FROM (
  SELECT 1 AS position, 'Pclass' AS feature, a1 AS stddev FROM s UNION ALL
  SELECT 2, 'Sex', a2 FROM s UNION ALL SELECT 3, 'Age', a3 FROM s UNION ALL
  SELECT 4, 'SibSp', a4 FROM s UNION ALL SELECT 5, 'Parch', a5 FROM s UNION ALL
  SELECT 6, 'Fare', a6 FROM s UNION ALL SELECT 7, 'Embarked', a7 FROM s UNION ALL
  SELECT 8, 'FamilySize', a8 FROM s UNION ALL SELECT 9, 'IsAlone', a9 FROM s)
"""

SCALED_FEATURES_SQL = f"""
WITH s AS (SELECT stddev_samp(Pclass) a1, stddev_samp(Sex) a2, stddev_samp(Age) a3,
                  stddev_samp(SibSp) a4, stddev_samp(Parch) a5, stddev_samp(Fare) a6,
                  stddev_samp(Embarked) a7, stddev_samp(FamilySize) a8,
                  stddev_samp(IsAlone) a9 FROM ({_TRAIN_FEATURES_SQL})),
f AS ({FEATURIZED_SQL})
SELECT PassengerId, {KEYED_PART_SQL} AS part,
       [CASE WHEN a1 > 0 THEN Pclass / a1 ELSE 0.0 END, CASE WHEN a2 > 0 THEN Sex / a2 ELSE 0.0 END,
        CASE WHEN a3 > 0 THEN Age / a3 ELSE 0.0 END, CASE WHEN a4 > 0 THEN SibSp / a4 ELSE 0.0 END,
        CASE WHEN a5 > 0 THEN Parch / a5 ELSE 0.0 END, CASE WHEN a6 > 0 THEN Fare / a6 ELSE 0.0 END,
        CASE WHEN a7 > 0 THEN Embarked / a7 ELSE 0.0 END,
        CASE WHEN a8 > 0 THEN FamilySize / a8 ELSE 0.0 END,
        CASE WHEN a9 > 0 THEN IsAlone / a9 ELSE 0.0 END] AS features,
       Survived
FROM f, s
"""
