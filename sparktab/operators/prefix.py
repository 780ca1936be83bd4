"""Running aggregates per key that stay parallel when one key holds most of the rows.

A window ``partitionBy(key).orderBy(x)`` puts every row of a key into one task. Here all rows are
sorted once by key and order into ranges of similar size, running aggregates are taken inside
each range, and the totals of a key's earlier ranges are combined in. Only keys that reach over
the border of a range have such totals, so their table has about one row per range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparktab.sources.workspace import materialize


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner"
                 ) -> DataFrame:
    """Join on ``keys`` treating NULL keys as equal (``<=>``, still an equi-join), keeping
    one copy of each key column; without keys ``right`` must be a single row."""
    if not keys:
        return left.crossJoin(right)
    renamed = right.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = [left[c].eqNullSafe(renamed[f"_k_{c}"]) for c in keys]
    return left.join(renamed, cond, how).drop(*[f"_k_{c}" for c in keys])


def _bit_xor(a, b):
    return F.coalesce(a, F.lit(0)).bitwiseXOR(F.coalesce(b, F.lit(0)))


_COMBINE = {
    "sum": (F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))),
    "max": (F.max, lambda a, b: F.greatest(a, b)),
    "xor": (F.bit_xor, _bit_xor),
}


def running_aggregates(df: DataFrame, keys: list[str], order: list[str],
                       aggs: dict[str, tuple[str, str]], inclusive: bool = False,
                       slices: int | None = None) -> DataFrame:
    """Add, for each ``out: (fn, col)``, ``fn`` ('sum', 'max' or 'xor') of ``col`` over the rows
    of the same key ordered before this one by ``order`` (this row too when ``inclusive``).

    ``order`` must be unique within a key. NULLs of the order columns sort first. A running sum
    or xor before the first row is 0; a running max is NULL. The rows are sorted into ``slices``
    ranges (default: the session's shuffle partitions, merged while they are small).

    The sorted rows are written once. Finding the ranges reads ``df`` a second time, so callers
    pass a compact table that is cheap to read.
    """
    upto = 0 if inclusive else -1
    by = [F.col(c).asc_nulls_first() for c in [*keys, *order]]
    ranged = df.repartitionByRange(*([slices] if slices else []), *by)
    rows = materialize(ranged.withColumn("_slice", F.spark_partition_id()))

    inner = Window.partitionBy("_slice", *keys) \
        .orderBy(*[F.col(c).asc_nulls_first() for c in order]) \
        .rowsBetween(Window.unboundedPreceding, upto)
    within = rows.withColumns(
        {f"_in_{out}": _COMBINE[fn][0](c).over(inner) for out, (fn, c) in aggs.items()})

    bordering = rows
    if keys:        # only the first key of a range can have begun in an earlier one
        first = rows.groupBy("_slice").agg(F.min(F.struct(*keys)).alias("_first"))
        bordering = join_on_keys(rows, F.broadcast(first.select("_first.*").distinct()), keys)
    totals = bordering.groupBy(*keys, "_slice").agg(
        *[_COMBINE[fn][0](c).alias(f"_tot_{out}") for out, (fn, c) in aggs.items()])
    before = Window.partitionBy(*keys).orderBy("_slice") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_slice", *[
        _COMBINE[fn][0](f"_tot_{out}").over(before).alias(f"_off_{out}")
        for out, (fn, _c) in aggs.items()])
    joined = join_on_keys(within, F.broadcast(offsets), [*keys, "_slice"], "left")
    return joined.withColumns(
        {out: _COMBINE[fn][1](F.col(f"_off_{out}"), F.col(f"_in_{out}"))
         for out, (fn, _c) in aggs.items()}
    ).drop("_slice", *[f"_in_{o}" for o in aggs], *[f"_off_{o}" for o in aggs])


def running_sums(df: DataFrame, keys: list[str], order_col: str, values: dict[str, str],
                 inclusive: bool = False) -> DataFrame:
    """Running sums of ``values`` (``out: col``) per key along unique ``order_col``."""
    return running_aggregates(df, keys, [order_col], {o: ("sum", c) for o, c in values.items()},
                              inclusive=inclusive)
