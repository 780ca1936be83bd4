"""Drawing documents that resemble a target corpus, by importance resampling.

Every text is described by how often its words and word pairs fall into hashed buckets. Buckets
that the target fills more than the documents do raise a document's weight. Adding Gumbel noise to
the weights and keeping the highest sums draws without replacement in proportion to the weights.

Corpora repeat many lines, such as menus and licences, so texts are cut at their line breaks. The
features of each distinct line are computed once and multiplied by how often the line occurs; pairs
that reach over a line break are added separately. This is done within slices of texts in the tasks
that read them, so no text is shuffled and each task sends one count per bucket at most.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.batches import stored, text_slices, utf8
from sparktab.operators.prefix import running_aggregates

BUCKETS = 10_000
LEAST_WORDS = 20
# ASCII letters in lower case, digits, bytes above 127 and line breaks stay; the rest parts words
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or c == 10 or chr(c).isalnum() else 32
               for c in range(256))


def _pairs(first: list[int], second: list[bytes]) -> np.ndarray:
    """CRC-32 of two words joined by a space, from the checksum of the first."""
    return np.fromiter(map(crc32, second, map(crc32, repeat(b" "), first)), np.int64, len(first))


@dataclass
class Segments:
    """Texts as occurrences of distinct lines."""

    line: np.ndarray            # distinct line of each occurrence
    text: np.ndarray            # text of each occurrence
    words: np.ndarray           # number of words in each distinct line
    buckets: np.ndarray         # features of the distinct lines
    owner: np.ndarray           # the distinct line of each feature
    over: np.ndarray            # buckets of the pairs that reach over line breaks
    over_text: np.ndarray       # the text of each such pair

    @classmethod
    def of(cls, texts: list[bytes], buckets: int = BUCKETS) -> Segments:
        known: dict[bytes, int] = {}
        line, text = [], []
        for at, folded in enumerate(t.translate(FOLDED) for t in texts):
            found = [known.setdefault(s, len(known)) for s in folded.split(b"\n")]
            line += found
            text += repeat(at, len(found))
        split = [s.split() for s in known]
        words = np.fromiter(map(len, split), np.int64, len(split))
        line, text = np.array(line, np.int64), np.array(text, np.int64)
        filled = words[line] > 0
        line, text = line[filled], text[filled]

        flat = [w for s in split for w in s]
        single = [*map(crc32, flat)]
        owner = np.repeat(np.arange(len(split)), words)
        inside = owner[1:] == owner[:-1]
        double = _pairs(single[:-1], flat[1:])[inside] if flat else np.zeros(0, np.int64)

        next_line = np.flatnonzero(text[1:] == text[:-1])
        ends = [crc32(split[i][-1]) for i in line[next_line].tolist()]
        over = _pairs(ends, [split[i][0] for i in line[next_line + 1].tolist()])
        return cls(line, text, words,
                   np.concatenate([np.array(single, np.int64), double]) % buckets,
                   np.concatenate([owner, owner[1:][inside]]), over % buckets, text[next_line])

    def totals(self, buckets: int) -> np.ndarray:
        """How many features of all texts fall into each bucket."""
        times = np.bincount(self.line, minlength=len(self.words))
        inside = np.bincount(self.buckets, times[self.owner], buckets)
        return inside.astype(np.int64) + np.bincount(self.over, minlength=buckets)

    def sums(self, gains: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Words of each text and the sum of the gains of its features."""
        of_line = np.bincount(self.owner, gains[self.buckets], len(self.words))
        total = (np.bincount(self.text, of_line[self.line], texts)
                 + np.bincount(self.over_text, gains[self.over], texts))
        words = np.bincount(self.text, self.words[self.line], texts)
        return words.astype(np.int64), total.astype(np.int64)


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, n): how many features of all of ``texts(text)`` fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches):
            total += Segments.of(utf8(batch.column("text")), buckets).totals(buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return (texts.select("text").mapInArrow(run, "bucket long, n long")
            .groupBy("bucket").agg(F.sum("n").alias("n")))


def bucket_gains(documents: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Per bucket a thousand times the log of how much larger its share is in the target than in
    the documents, one added to each count and the result rounded down."""
    both = (bucket_counts(documents, buckets).withColumnRenamed("n", "s")
            .join(bucket_counts(target, buckets).withColumnRenamed("n", "t"), "bucket", "full")
            .fillna(0).collect())       # one row a bucket at most
    all_s, all_t = (sum(r[side] for r in both) + buckets for side in "st")
    gains = np.zeros(buckets, np.int64)
    for r in both:
        ratio = (r["t"] + 1) * all_s / ((r["s"] + 1) * all_t)
        gains[r["bucket"]] = math.floor(1000 * math.log(ratio))
    return gains


def gumbel_noise(seed: int, key: Column) -> Column:
    """Thousand times a Gumbel variate drawn by a hash of ``key``, rounded down."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")).cast("binary"), 256)
    drawn = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    return F.floor(-1000 * F.log(-F.log(drawn))).cast("long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7,
             least_words: int = LEAST_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) for every row of ``documents(doc_id, text)``.

    Draws ``percent`` of the documents that have ``least_words`` words or more, those most like
    ``target(text)`` being likelier; ``rank`` numbers the drawn ones from 1 and is null for the
    others. ``weight`` is the mean gain of a document's features, rounded down, and 0 without
    features, as for null and empty texts. Ties go to the smaller doc_id. Repeated rows are weighed
    and drawn apart. The same rows are drawn on every run and cluster.
    """
    gains = bucket_gains(documents, target, buckets)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            texts = utf8(batch.column("text"))
            words, total = Segments.of(texts, buckets).sums(gains, len(texts))
            features = 2 * words - (words > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words), pa.array(features),
                 pa.array(total // np.maximum(features, 1))],
                ["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, n_words long, n_features long, weight long")
    score = F.col("weight") + F.coalesce(gumbel_noise(seed, F.col("doc_id")), F.lit(0))
    scored = stored(weighed.withColumn("score", score), "weighed-documents")
    return draw_highest(scored, F.col("n_words") >= least_words, percent).select(
        "doc_id", "n_features", "weight", "score", "rank")


def draw_highest(scored: DataFrame, eligible: Column, percent: int) -> DataFrame:
    """Add ``rank``: the place of the ``percent`` of eligible rows with the highest ``score``."""
    drawn = scored.where(eligible).count() * percent // 100
    ordered = scored.withColumns({
        "_left_out": ~eligible, "_falling": -F.col("score"), "_one": F.lit(1)})
    placed = running_aggregates(ordered, [], ["_left_out", "_falling", "doc_id"],
                                {"_place": ("sum", "_one")}, inclusive=True)
    rank = F.when(~F.col("_left_out") & (F.col("_place") <= drawn), F.col("_place"))
    return placed.withColumn("rank", rank).drop("_left_out", "_falling", "_one", "_place")
