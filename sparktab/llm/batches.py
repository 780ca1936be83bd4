"""Helpers for Arrow-batched work on long texts: bounded slices, whole groups, word hashes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sparktab.sources.workspace import run_folder

SLICE_BYTES = 8 << 20


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared checkpoint folder and continue from the copy,
    so that several branches read it and lost executors cost no recomputation."""
    path = run_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of each table that is written inside as soon as it is written.
    Spark otherwise keeps them until its driver happens to clean up its memory, which may be long
    after the disks are full."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def schema_with(df: DataFrame, **types: str) -> StructType:
    """The schema of ``df`` with more columns at its end."""
    more = StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in types.items()))
    return StructType([*df.schema.fields, *more.fields])


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds about ``limit`` bytes of ``column`` (one row at
    least), which bounds the memory of a task whatever the length of its texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.binary_length(batch.column(column)).fill_null(0)
        ends = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of a string column as UTF-8 bytes; null becomes empty."""
    return column.cast(pa.binary()).fill_null(b"").to_pylist()


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Re-cut batches that are sorted by ``key`` so that no group of equal keys is split."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if (keys != keys[-1]).any() else 0
        if held and (cut or held[-1].column(key)[-1].as_py() != keys[0]):
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        elif cut:
            yield pa.Table.from_batches([batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


class WordTable(dict):
    """Word -> value computed once per distinct word; forgets everything when it holds
    ``limit`` words, so its memory does not grow with the corpus."""

    def __init__(self, compute: Callable, limit: int = 250_000):
        super().__init__()
        self.compute, self.limit = compute, limit

    def __missing__(self, word):
        if len(self) >= self.limit:
            self.clear()
        value = self[word] = self.compute(word)
        return value


def word_hashes() -> WordTable:
    return WordTable(xxhash.xxh3_64_intdigest)


def hash_words(table: WordTable, words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(table.__getitem__, words), np.uint64, len(words))


class IdFilter:
    """A one-hash filter over 64-bit values: may say yes wrongly, never no.

    It is built by an aggregate and has at least eight bits a value, but never more than
    ``2 ** MOST_BITS`` (64 MB), so it can be sent to every task; an exact join must follow.
    """

    LEAST_BITS, MOST_BITS = 24, 29

    def __init__(self, data: np.ndarray, bits: int):
        self.data, self.bits = data, bits

    @classmethod
    def of(cls, df: DataFrame, column: str) -> IdFilter:
        bits = min(max(cls.LEAST_BITS, (8 * df.count()).bit_length()), cls.MOST_BITS)
        slot = F.expr(f"pmod({column}, {1 << bits}) + 1")  # parts count from 1 for slots from 1
        parts = (df.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
                 .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bitmap")))
        data = np.zeros((1 << bits) // 8, np.uint8)
        for row in parts.toLocalIterator():
            at = (row["part"] - 1) * 4096
            data[at:at + 4096] = np.frombuffer(row["bitmap"], np.uint8)
        return cls(data, bits)

    def may_hold(self, values: np.ndarray) -> np.ndarray:
        slot = values.astype(np.int64) & ((1 << self.bits) - 1)
        return (self.data[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1


def empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
