"""Training rows for trees: rows that no split can tell apart become one row with a weight.

Trees compare a feature only with the borders of its few bins. Rows that share all bins and the
label take the same way through every tree, so their number is all that a fit needs of them. There
are only so many combinations of bins, however many rows there are.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.sources.workspace import materialize

WEIGHT = "_rows"
LEAST_PARTITIONS, ROWS_PER_PARTITION = 8, 100_000


def bin_values(columns: DataFrame, bins: int) -> dict[str, list[float]]:
    """For each column with more than ``bins`` different values at most ``bins`` of them, in order
    and with about as many rows near each; values that fill several bins count once."""
    different = columns.agg(*[F.approx_count_distinct(c).alias(c) for c in columns.columns])
    many = [c for c, n in different.first().asDict().items() if n > bins]
    if not many:
        return {}
    steps = 8 * bins
    found = columns.approxQuantile(many, [(i + 0.5) / steps for i in range(steps)], 0.25 / steps)
    values = {}
    for name, quantiles in zip(many, found):
        near = sorted(set(quantiles))
        count = min(bins, len(near))
        values[name] = [near[(2 * i + 1) * len(near) // (2 * count)] for i in range(count)]
    return values


def nearest(column: str, values: list[float]) -> Column:
    """The nearest of the sorted ``values``, the smaller one from the middle between two. Trees put
    their borders there as well, so a value and its nearest one are always on the same side."""
    found = F
    for low, high in zip(values, values[1:]):
        found = found.when(F.col(column) <= (low + high) / 2, low)
    return F.lit(values[-1]) if found is F else found.otherwise(values[-1])


def weighted_rows(rows: DataFrame, size: int, bins: int, vector: str = "features",
                  label: str = "label") -> DataFrame:
    """One row for all ``rows`` that share the label and the bins of the ``size`` features in
    ``vector``; ``_rows`` is their number."""
    names = [f"f{i}" for i in range(size)]
    columns = rows.select(vector_to_array(vector).alias("v"), label).select(
        *[F.col("v")[i].alias(c) for i, c in enumerate(names)], label)
    values = bin_values(columns.drop(label), bins)
    counted = materialize(columns.select(label, *[
        nearest(c, values[c]).alias(c) if c in values else c for c in names])
        .groupBy(label, *names).count())
    partitions = max(LEAST_PARTITIONS, -(-counted.count() // ROWS_PER_PARTITION))
    laid_out = counted.repartition(partitions, *names).sortWithinPartitions(*names, label)
    return materialize(laid_out.select(array_to_vector(F.array(*names)).alias(vector), label,
                                       F.col("count").cast("double").alias(WEIGHT)))


def in_shares(rows: DataFrame, number: int) -> DataFrame:
    """The weighted rows cut into about ``number`` shares of similar weight, at least one a row."""
    most = (rows.agg(F.sum(WEIGHT)).first()[0] or 1.0) / number
    shares = F.ceil(F.col(WEIGHT) / most).cast("int")
    return rows.withColumn("_shares", shares).withColumn(WEIGHT, F.col(WEIGHT) / F.col("_shares")) \
        .withColumn("_share", F.explode(F.sequence(F.lit(1), "_shares"))).drop("_share", "_shares")
