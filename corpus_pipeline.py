"""Prepare a training corpus: raw documents to the token ids of clean, distinct ones.

Each stage takes (spark, docs, data_dir), with ``docs`` holding what the stage before it kept,
and is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.llm import contamination, language, near_duplicates, piece_encoding, quality
from sparktab.llm.batches import stored
from sparktab.sources.tables import table

PIECE_MODEL = "piece_bpe_32k.model"
KEY = "row key"


def _keyed(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` written with a key of its own for each row, as ids can be missing or repeated, and
    its texts with that key as their doc_id."""
    # the low bits differ between partitions too, which filters over ids rely on
    spread = F.pmod(F.xxhash64(F.spark_partition_id()), F.lit(1 << 24))
    keyed = stored(docs.withColumn(KEY, F.monotonically_increasing_id().bitwiseXOR(spread)),
                   "keyed-documents")
    return keyed, keyed.select(F.col(KEY).alias("doc_id"), "text")


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``docs`` has a column of that name."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts. It learns from the labelled ones.

    Null and empty texts are judged like any other; repeated rows stay or go together.
    """
    score = _unused(docs, "quality_score")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.fit_quality(docs, labels)
    scored = quality.score_quality(docs, weights, score)
    return scored.where(F.col(score) >= 0.5).select(docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents most of whose words fit one of the corpus's languages, be it always the same or
    not; the language of most words replaces a missing ``lang``.

    Texts that are null or have no letter go; repeated rows stay or go together.
    """
    known = docs.select("doc_id", "text", F.col("lang").alias("language"))
    name, score, fit = (_unused(docs, c) for c in ("found_lang", "found_score", "found_fit"))
    found = language.detect_language(docs, language.fit_languages(known), name, score, fit)
    return (found.where(F.col(fit) >= 0.5)
            .withColumn("lang", F.coalesce("lang", name)).select(docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near duplicates, that with the least doc_id."""
    keyed, texts = _keyed(docs)
    groups = near_duplicates.near_duplicates(texts).select(F.col("doc_id").alias(KEY), "component_id")
    first = groups.join(keyed.select(KEY, "doc_id"), KEY).groupBy("component_id").agg(
        F.min(F.struct(F.isnull("doc_id"), "doc_id", KEY)).alias("first"))
    return keyed.join(first.select(F.col("first")[KEY].alias(KEY)), KEY, "left_semi").select(
        docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    keyed, texts = _keyed(docs)
    found = contamination.find_passages(texts, table(spark, data_dir, "benchmark"))
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias(KEY))
    return keyed.join(hit, KEY, "left_anti").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Piece ids of every document, packed, and the text they decode to. A null text counts as
    empty; repeated rows come back repeated."""
    model = f"{os.environ['TOKENIZER_DIR']}/{PIECE_MODEL}"
    return piece_encoding.encode_documents(docs, model)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace("_", "-"))
    return docs
