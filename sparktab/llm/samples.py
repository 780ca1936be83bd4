"""Fitting small models on a bounded sample of labelled rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label (all, if it has fewer), drawn by a hash of
    ``key``, so that the same rows are drawn on every run and cluster."""
    rates = rows.groupBy(label).agg(F.least(F.lit(1.0), per_label / F.count("*")).alias("rate"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(11)), F.lit(1 << 30)) / (1 << 30)
    return rows.join(F.broadcast(rates), label).where(draw < F.col("rate")).drop("rate")


def fit_in_one_task(sample: DataFrame, order: str,
                    fit: Callable[[Iterator[pa.RecordBatch]], bytes]) -> bytes | None:
    """Run ``fit`` over a bounded sample, sorted by ``order``, in a single task and return the
    packed model; None if the sample is empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_pydict({"model": pa.array([fit(batches)], pa.binary())})

    model = sample.repartition(1).sortWithinPartitions(order).mapInArrow(run, "model binary")
    row = model.first()
    return row["model"] if row else None
