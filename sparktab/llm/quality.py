"""Text quality by logistic regression on hashed word n-grams.

Training uses follow-the-regularised-leader updates with one learning rate per weight, which
keeps most weights at exactly zero; a score is the sparse dot product of a text's n-gram shares
with the weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.llm.batches import WordTable, schema_with, text_slices, utf8
from sparktab.llm.samples import bounded_sample, fit_in_one_task

SLOTS = 1 << 20
SAMPLE_PER_LABEL = 5000
PASSES = 3
RATE, SMOOTH, L1, L2 = 2.0, 0.01, 5e-3, 1e-6
REPEAT, FIRST = 77_777, 55_555
# runs of letters and digits (UTF-8 bytes above 127 count as letters), runs of other signs
TOKENS = re.compile(rb"[0-9A-Za-z\x80-\xff]+|[^\s0-9A-Za-z\x80-\xff]+").findall


class NgramShares:
    """Slots of the one- and two-word n-grams of texts. A word equal to the one before it is
    written as a repeat mark, and a word's case form counts beside the word."""

    def __init__(self):
        self.words = WordTable(lambda w: (crc32(w.lower()) << 2)
                               | (w.isupper() and len(w) > 1) << 1 | w.isalnum())

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All slots end to end, and the number of slots of each text."""
        tokens = [TOKENS(t) for t in texts]
        counts = np.array([len(t) for t in tokens], np.int64)
        codes = np.fromiter((self.words[w] for t in tokens for w in t), np.int64, counts.sum())
        same = np.zeros(len(codes), bool)
        same[1:] = codes[1:] == codes[:-1]
        before = np.concatenate(([FIRST], codes[:-1])) if len(codes) else codes
        starts = (np.cumsum(counts) - counts)[counts > 0]
        same[starts], before[starts] = False, FIRST
        codes = np.where(same, REPEAT, codes)
        form = (codes & 3) + 8
        grams = np.stack([codes, codes * 1_000_003 + before + 1, form], axis=1).ravel()
        mixed = grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(44)).astype(np.int64), counts * 3


def fit_ftrl(examples: list[tuple[np.ndarray, np.ndarray, int]], balance: float) -> np.ndarray:
    """Weights (the last is the bias) after a few passes over (slots, shares, label)."""
    z, n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
    order = np.random.default_rng(5)

    def weights(at):
        return np.where(np.abs(z[at]) <= L1, 0.0, (np.sign(z[at]) * L1 - z[at])
                        / ((SMOOTH + np.sqrt(n[at])) / RATE + L2))

    for _ in range(PASSES):
        for i in order.permutation(len(examples)):
            at, share, label = examples[i]
            w = weights(at)
            p = 1 / (1 + np.exp(-np.clip(w @ share, -30, 30)))
            g = (p - label) * share * (balance if label == 0 else 1.0)
            step = (np.sqrt(n[at] + g * g) - np.sqrt(n[at])) / RATE
            z[at] += g - step * w
            n[at] += g * g
    return weights(np.arange(SLOTS + 1)).astype(np.float32)


def _fit(batches: Iterator[pa.RecordBatch]) -> bytes:
    shares, examples = NgramShares(), []
    for batch in text_slices(batches):
        slots, counts = shares(utf8(batch.column("text")))
        ends = np.cumsum(counts)
        for end, n, label in zip(ends, counts, batch.column("label").to_pylist()):
            at, times = np.unique(slots[end - n:end], return_counts=True)
            examples.append((np.append(at, SLOTS).astype(np.int32),
                             np.append(times / max(n, 1), 0.05).astype(np.float32), label))
    good = sum(label for _, _, label in examples)
    return fit_ftrl(examples, max(1.0, good / max(1, len(examples) - good))).tobytes()


def fit_quality(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL
                ) -> np.ndarray:
    """Weights learnt from ``documents(doc_id, text)`` by ``labels(doc_id, label)``, with label 1
    for good texts.

    About ``per_label`` labels of each kind are drawn before their texts are looked up, so the
    drawn ids can be broadcast whatever the size of both tables, and no other text is moved.
    Labels other than 0 and 1 are left out; repeated rows count once, and of several texts with
    one doc_id the first in order is used. Without any row all weights are zero, and every score
    is 0.5.
    """
    given = labels.select("doc_id", F.col("label").cast("int").alias("label"))
    drawn = bounded_sample(given.where("label in (0, 1)").distinct(), "label", "doc_id", per_label)
    rows = (documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
            .groupBy("doc_id", "label").agg(F.min("text").alias("text")))
    model = fit_in_one_task(rows, "doc_id", _fit)
    return np.frombuffer(model, np.float32) if model else np.zeros(SLOTS + 1, np.float32)


def score_quality(documents: DataFrame, weights: np.ndarray, column: str = "score") -> DataFrame:
    """``documents`` with the probability, 0 to 1, that its ``text`` is good in ``column``.

    A column of that name is replaced. Null and empty texts get the score of the bias alone.
    """
    model = documents.sparkSession.sparkContext.broadcast(weights)
    plain = documents.drop(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares, w = NgramShares(), model.value
        for batch in text_slices(batches):
            slots, counts = shares(utf8(batch.column("text")))
            sums = np.concatenate(([0.0], np.cumsum(w[slots], dtype=np.float64)))
            ends = np.cumsum(counts)
            margin = (sums[ends] - sums[ends - counts]) / np.maximum(counts, 1) + 0.05 * w[SLOTS]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))],
                [*batch.schema.names, column])

    return plain.mapInArrow(run, schema_with(plain, **{column: "double"}))
