"""Benchmark passages in training documents, found by winnowing.

Texts are cut into grams of ``GRAM`` words. Of every ``WINDOW`` words in a row only the gram with
the least hash is kept, so any two texts that share ``WINDOW`` words in a row also share a kept
gram. Kept grams of documents and benchmark items are joined, and every hit is extended word by
word over the neighbourhood it carries. Hits therefore lose no shared window, and only real
ones remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.llm.batches import IdFilter, hash_words, stored, text_slices, utf8, word_hashes

WINDOW, GRAM = 10, 5
AROUND = WINDOW - GRAM
MIX = np.uint64(0x9E3779B97F4A7C15)
# ASCII letters in lower case, digits and all bytes above 127 stay; anything else parts words
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
               for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    return text.translate(FOLDED).split()


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` neighbouring word hashes."""
    spans = max(len(words) - size + 1, 0)
    h = np.full(spans, size, np.uint64)
    for i in range(size):
        h = (h ^ (h >> np.uint64(32))) * MIX + words[i:i + spans]
    return (h ^ (h >> np.uint64(31))) * MIX


def kept_grams(hashes: np.ndarray) -> np.ndarray:
    """Positions of the least hash (the last among equals) of every ``AROUND + 1`` in a row."""
    if len(hashes) <= AROUND:
        return np.zeros(0, np.int64)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, AROUND + 1)[:, ::-1]
    at = np.arange(len(windows)) + AROUND - windows.argmin(axis=1)
    return at[np.concatenate(([True], at[1:] != at[:-1]))]


HIT = ("array<struct<gram: long, whole: boolean, at: long, before: array<long>, here: array<long>, "
       "after: array<long>>>")
LONGS = pa.list_(pa.int64())
HITS = pa.list_(pa.struct([("gram", pa.int64()), ("whole", pa.bool_()), ("at", pa.int64()),
                           ("before", LONGS), ("here", LONGS), ("after", LONGS)]))


def _grams(words: np.ndarray, at: np.ndarray, hashes: np.ndarray, size: int, whole: bool
           ) -> Iterator[dict]:
    """Grams with the words around them, nearest first, as far as a shared window can reach."""
    around, longs = 0 if whole else AROUND, words.view(np.int64)
    for h, i in zip(hashes.view(np.int64).tolist(), at.tolist()):
        yield {"gram": h, "whole": whole, "at": i, "here": longs[i:i + size].tolist(),
               "before": longs[max(0, i - around):i][::-1].tolist(),
               "after": longs[i + size:i + size + around].tolist()}


def _item_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table = word_hashes()
    for batch in text_slices(batches):
        for item, text in zip(batch.column("item_id").to_pylist(), utf8(batch.column("text"))):
            words = hash_words(table, words_of(text))
            n = len(words)
            whole = n < WINDOW
            hashes = gram_hashes(words, n if whole else GRAM)
            at = np.arange(min(n, 1)) if whole else kept_grams(hashes)
            rows = list(_grams(words, at, hashes[at], n if whole else GRAM, whole))
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([item], pa.string()),
                                              "hits": pa.array([rows], HITS)})


def _document_grams(wanted: IdFilter, short: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_hashes()
        for batch in text_slices(batches):
            totals, found = [], []
            for text in utf8(batch.column("text")):
                words = hash_words(table, words_of(text))
                rows = []
                for size, whole in [(GRAM, False), *((n, True) for n in short)]:
                    hashes = gram_hashes(words, size)
                    at = np.arange(len(hashes)) if whole else kept_grams(hashes)
                    at = at[wanted.may_hold(hashes[at])]
                    rows += _grams(words, at, hashes[at], size, whole)
                totals.append(len(words))
                found.append(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"),
                 pa.array(totals, pa.int64()), pa.array(found, HITS)],
                ["row", "doc_id", "n_words", "hits"])
    return run


def _equal_words(left: str, right: str) -> Column:
    """How many words two neighbourhoods share from their start."""
    differs = f"array_position(zip_with({left}, {right}, (x, y) -> coalesce(x = y, false)), false)"
    return F.expr(f"if({differs} = 0, size({left}), {differs} - 1)")


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_hit, item_ids) for every row of ``documents(doc_id, text)``.

    A window is ``WINDOW`` words in a row of a ``benchmark(item_id, text)`` item; an item of
    fewer words is one window. ``n_hit`` counts the words of a document inside any occurrence of
    a window, ``item_ids`` lists the items (as text, sorted) that have one there. Null and empty
    texts have no words and no hits, items without words are never found; repeated rows come back
    repeated, and repeated items count once.
    """
    items = stored(benchmark.select("item_id", "text").where("item_id is not null")
                   .withColumn("item_id", F.col("item_id").cast("string"))
                   .mapInArrow(_item_grams, f"item_id string, hits {HIT}")
                   .select("item_id", F.inline("hits")), "benchmark-grams")
    short = sorted(r[0] for r in items.where("whole").select(F.size("here")).distinct().collect())
    known = (items.groupBy("gram", "whole", "before", "here", "after")
             .agg(F.collect_set("item_id").alias("item_ids"))
             .withColumnsRenamed({"before": "b", "here": "h", "after": "a"}))
    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    docs = stored(rows.mapInArrow(
        _document_grams(IdFilter.of(items, "gram"), short),
        f"row long, doc_id {kind}, n_words long, hits {HIT}"),
        "document-grams")
    hits = (docs.select("row", F.inline("hits")).join(known, ["gram", "whole"])
            .where("here = h")
            .withColumn("low", F.col("at") - _equal_words("before", "b"))
            .withColumn("high", F.col("at") + F.size("here") + _equal_words("after", "a"))
            .where(f"whole or high - low >= {WINDOW}"))
    covered = F.expr("""aggregate(array_sort(spans), struct(0L as n, 0L as reach), (s, x) -> struct(
        s.n + greatest(0L, x.high - greatest(x.low, s.reach)) as n,
        greatest(s.reach, x.high) as reach), s -> s.n)""")
    found = (hits.groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("spans"),
                                     F.collect_set("item_ids").alias("items"))
             .select("row", covered.alias("n_hit"),
                     F.array_sort(F.array_distinct(F.flatten("items"))).alias("item_ids")))
    return docs.drop("hits").join(found, "row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))

