"""One query per operator, over whole tables: each takes (spark, data_dir), returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.llm import (contamination, importance, language, main_text, near_duplicates,
                          nearest_vectors, ngram_scores, packing, piece_encoding, quality, sharding,
                          token_counts)
from sparktab.llm.samples import fold
from sparktab.sources.tables import table
from sparktab.sources.workspace import run_folder

PIECE_MODEL = "piece_bpe_32k.model"
RANKS = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "documents").select("doc_id", "text")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page and its length."""
    texts = main_text.extract_main_text(table(spark, data_dir, "pages").select("page_id", "url",
                                                                             "html"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, written to the shard of each, which stays when its text changes."""
    placed = sharding.place_on_shards(table(spark, data_dir, "documents"), "doc_id", SHARDS)
    path = run_folder(spark, "document-shards")
    sharding.write_shards(placed, path)
    return spark.read.schema(placed.schema).parquet(path)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a model of four of five folds."""
    held_out = fold("doc_id", 5) == 1
    scores = ngram_scores.score_texts(
        _texts(spark, data_dir).withColumn("training", F.coalesce(~held_out, F.lit(False))))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def nearest_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best partners by inner product of every fiftieth vector."""
    return nearest_vectors.nearest_vectors(table(spark, data_dir, "embeddings"),
                                           F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
                     ) -> DataFrame:
    """All documents as token ids in sequences of 2048."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    encode, end = packing.byte_pair_ids(spark, f"{folder}/{RANKS}")
    return packing.pack_documents(_texts(spark, data_dir), encode, end)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from three of four folds of ``lang``."""
    docs, held_out = table(spark, data_dir, "documents"), fold("doc_id", 4) == 2
    known = docs.where(~held_out).select("doc_id", "text", F.col("lang").alias("language"))
    found = language.detect_language(docs.select("doc_id", "text"), language.fit_languages(known),
                                     "lang_pred", "score")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
                    ) -> DataFrame:
    """Number and digests of every document's piece ids and of the text they decode to."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = piece_encoding.encode_documents(_texts(spark, data_dir), f"{folder}/{PIECE_MODEL}")
    return pieces.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every document; ``kept`` marks one document of each group."""
    return near_duplicates.near_duplicates(_texts(spark, data_dir))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from two of three folds of the labels."""
    docs, held_out = _texts(spark, data_dir), fold("doc_id", 3) == 1
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.fit_quality(docs, labels.where(~held_out))
    return quality.score_quality(docs, weights).select(
        "doc_id", held_out.alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found in it."""
    found = contamination.find_passages(_texts(spark, data_dir),
                                        table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit",
                        F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "item_ids").cast("binary"), 256)
                        .alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble those of the benchmark."""
    return importance.resample(_texts(spark, data_dir), table(spark, data_dir, "benchmark"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
                          ) -> DataFrame:
    """Length of every document in tokens, and whether it exceeds a context of 2048."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    counts = token_counts.count_tokens(_texts(spark, data_dir), f"{folder}/{WORD_TOKENIZER}")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
