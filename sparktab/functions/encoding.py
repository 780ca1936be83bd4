"""Column expressions for encoding, rendering and hashing; all run inside Spark's codegen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def binary_code(col: str | Column, positive: str) -> Column:
    """1 when the value equals ``positive`` exactly (case and blanks matter), else 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c == F.lit(positive), F.lit(1)).otherwise(F.lit(0))


def ordinal_code(col: str | Column, mapping: tuple[tuple[str, int], ...], default: int) -> Column:
    """Fixed value-to-code lookup; unknown values and NULL take ``default``.

    A literal map keeps the codes independent of the data, unlike a fitted string indexer.
    """
    c = F.col(col) if isinstance(col, str) else col
    lookup = F.create_map(*[x for value, code in mapping for x in (F.lit(value), F.lit(code))])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(default)).cast("int")


def probability_text(arr: str | Column) -> Column:
    """Render the two class probabilities as ``[p0,p1]``.

    Each number is Spark's shortest round-tripping text of the double, so the string reads
    back to the same values; NaN is written ``NaN``.
    """
    a = F.col(arr) if isinstance(arr, str) else arr
    return F.concat(
        F.lit("["), F.element_at(a, 1).cast("string"), F.lit(","),
        F.element_at(a, 2).cast("string"), F.lit("]"),
    )


def class_label(pred: str | Column, positive: str = "Survived",
                negative: str = "Did not survive") -> Column:
    """Text of a predicted class: ``positive`` for class 1, ``negative`` otherwise."""
    p = F.col(pred) if isinstance(pred, str) else pred
    return F.when(p.cast("int") == 1, F.lit(positive)).otherwise(F.lit(negative))


def keyed_hash_prefix(key: str | Column, seed: int = 42, chars: int = 8) -> Column:
    """First ``chars`` hex digits of md5('<seed>:<key>'), the basis of the keyed split."""
    k = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string"))), 1, chars)


def clean_metric(col: str | Column) -> Column:
    """NaN becomes NULL, so a broken metric can never win a comparison (NaN sorts highest)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)
