"""Train/validation splits, by key or at random, and columns put in random order."""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktab.functions.encoding import keyed_hash_prefix
from sparktab.operators.prefix import running_aggregates
from sparktab.sources.workspace import materialize


def hash_threshold(fraction: float, chars: int = 8) -> str:
    """Hex text below which a hash prefix falls with probability ``fraction``."""
    return format(math.ceil(fraction * 16 ** chars), f"0{chars}x")


def keyed_split(df: DataFrame, key: str, train_fraction: float = 0.8, seed: int = 42,
                part_col: str = "part") -> DataFrame:
    """Label each row 'train' or 'validation' from md5('<seed>:<key>').

    Rows that share a key always share a part, and the result does not depend on
    partitioning, order or reruns. Narrow: no shuffle.
    """
    inside = keyed_hash_prefix(key, seed) < F.lit(hash_threshold(train_fraction))
    return df.withColumn(part_col, F.when(inside, F.lit("train")).otherwise(F.lit("validation")))


def random_split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                 names=("train", "validation"), part_col: str = "part") -> DataFrame:
    """Seeded random split into disjoint parts, labelled in one pass.

    Which rows land where depends on partitioning (as with ``DataFrame.randomSplit``); use
    ``keyed_split`` when the split must be reproducible across layouts.
    """
    total = sum(weights)
    part = F.lit(names[-1])
    for name, weight in reversed(list(zip(names[:-1], weights[:-1]))):
        below = sum(weights[:names.index(name) + 1]) / total
        part = F.when(F.col("_draw") < below, F.lit(name)).otherwise(part)
    return df.withColumn("_draw", F.rand(seed)).withColumn(part_col, part).drop("_draw")


def split(df: DataFrame, weights=(0.8, 0.2), seed: int = 42, key: str | None = None,
          part_col: str = "part") -> DataFrame:
    """Train/validation split: keyed on ``key`` when given (reproducible anywhere), else
    seeded random (layout dependent)."""
    if key is not None:
        return keyed_split(df, key, weights[0] / sum(weights), seed, part_col)
    return random_split(df, weights, seed, part_col=part_col)


def shuffled_columns(df: DataFrame, columns: tuple[str, ...], seed: int = 42) -> DataFrame:
    """``df`` once per column, named by ``shuffled``, with that column's values in random order
    among the rows, and once as it is, where ``shuffled`` is NULL.

    The rows are numbered in two random orders. Row ``i`` of the first takes the value of row
    ``i + shift`` of the second, with another shift for each column, so every value occurs as often
    as before, and no order is made in one task. The orders follow from hashes of the rows' values:
    the same rows and seed give the same result however the rows are laid out.
    """
    hashed = {f"_order{n}": F.xxhash64(F.lit(seed + n), *df.columns) for n in (0, 1)}
    rows = materialize(df.withColumns({**hashed, "_one": F.lit(1)}))
    total = rows.count()
    for n in (0, 1):
        # rows that are equal throughout may take each other's place
        rows = running_aggregates(rows, [], [f"_order{n}", *df.columns], {f"_at{n}": ("sum", "_one")})
    rows = materialize(rows)
    shift = {c: int(hashlib.md5(f"{seed}:{c}".encode()).hexdigest(), 16) % max(total, 1)
             for c in columns}
    given = rows.select(F.inline(F.array(*[
        F.struct(F.pmod(F.col("_at1") - shift[c], F.lit(max(total, 1))).alias("_at0"),
                 F.lit(c).alias("shuffled"), F.col(c).cast("double").alias("_value"))
        for c in columns])))
    taken = rows.join(given, "_at0").select("shuffled", *[
        F.when(F.col("shuffled") == c, F.col("_value").cast(df.schema[c].dataType))
         .otherwise(F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])
    return taken.unionByName(rows.select(F.lit(None).cast("string").alias("shuffled"), *df.columns))
