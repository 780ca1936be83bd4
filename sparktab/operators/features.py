"""Feature operators: fixed encodings, constant fills, derived columns and their reports.

Every operator is a narrow projection or a single partial+final aggregation, so featurizing
adds no shuffle and runs in the scan's whole-stage-codegen stage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from sparktab.functions.encoding import binary_code, ordinal_code
from sparktab.spec import FeatureSpec


def _require_string(df: DataFrame, cols) -> None:
    for c in cols:
        if c in df.columns and not isinstance(df.schema[c].dataType, StringType):
            raise TypeError(f"column {c!r} must hold raw text to be encoded, "
                            f"found {df.schema[c].dataType.simpleString()}")


def encode_binary(df: DataFrame, col: str, positive: str) -> DataFrame:
    """``col`` becomes 1 for exactly ``positive`` and 0 for anything else, NULL included."""
    _require_string(df, [col])
    return df.withColumn(col, binary_code(col, positive))


def encode_ordinal(df: DataFrame, col: str, mapping: tuple[tuple[str, int], ...],
                   default: int = 0) -> DataFrame:
    """``col`` becomes its fixed code; unknown values and NULL take ``default``."""
    _require_string(df, [col])
    return df.withColumn(col, ordinal_code(col, mapping, default))


def encode(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace the category columns with their integer codes."""
    for c, (pos, _neg) in spec.binary.items():
        if c in df.columns:
            df = encode_binary(df, c, pos)
    for c, mapping in spec.ordinal.items():
        if c in df.columns:
            df = encode_ordinal(df, c, mapping, spec.ordinal_default)
    return df


def _fill_expr(df: DataFrame, col: str, value) -> Column:
    dtype = df.schema[col].dataType
    c = F.col(col)
    missing = c.isNull()
    if isinstance(dtype, (DoubleType, FloatType)):
        missing = missing | F.isnan(c)
    return F.when(missing, F.lit(value).cast(dtype)).otherwise(c)


def impute(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Constant fill of NULL, and of NaN in floating columns, keeping each column's type."""
    cols = {c: _fill_expr(df, c, v) for c, v in fills.items() if c in df.columns}
    return df.withColumns(cols) if cols else df


def derive_sum(df: DataFrame, out: str, cols, offset: int = 0) -> DataFrame:
    """``out`` = sum of ``cols`` + ``offset`` (apply after the fills)."""
    return df.withColumn(out, reduce(lambda a, b: a + b, [F.col(c) for c in cols]) + F.lit(offset))


def derive_flag(df: DataFrame, out: str, predicate: Column) -> DataFrame:
    """``out`` = 1 where ``predicate`` holds, else 0."""
    return df.withColumn(out, F.when(predicate, F.lit(1)).otherwise(F.lit(0)))


def derive(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Add the sum features, then the indicator features that may read them."""
    for out, (cols, offset) in spec.sums.items():
        df = derive_sum(df, out, cols, offset)
    for out, (src, v) in spec.flags.items():
        df = derive_flag(df, out, F.col(src) == F.lit(v))
    return df


def select_present(df: DataFrame, cols, label: str | None = None) -> DataFrame:
    """Keep the listed columns in order, skipping absent ones, then the label if asked."""
    keep = [c for c in cols if c in df.columns]
    if label and label in df.columns:
        keep.append(label)
    return df.select(*keep)


def featurize(df: DataFrame, spec: FeatureSpec, keep_label: bool = True) -> DataFrame:
    """Raw rows to the id, the model features and (optionally) the untouched label.

    One output row per input row; the label keeps NULLs and out-of-range values as they are.
    """
    out = derive(impute(encode(df, spec), spec.fills), spec)
    return select_present(out, spec.output_columns, spec.label_col if keep_label else None)


def as_label(df: DataFrame, label_col: str, name: str = "label") -> DataFrame:
    """Rename the configured label column to the name estimators expect, when present."""
    if label_col != name and label_col in df.columns:
        return df.withColumnRenamed(label_col, name)
    return df


def _stack(pairs: list[tuple[str, Column]], names: tuple[str, str]) -> Column:
    """Unpivot (name, value) pairs into rows via ``inline`` over an array of structs."""
    return F.inline(F.array(*[F.struct(F.lit(n).alias(names[0]), v.alias(names[1]))
                              for n, v in pairs]))


def imputation_report(datasets: dict[str, DataFrame], spec: FeatureSpec) -> DataFrame:
    """Per dataset and numeric fill column: rows, NULLs, NaNs and how many get the default.

    One aggregation pass per dataset; the result has a handful of rows.
    """
    parts = []
    for name, df in datasets.items():
        cols = [c for c in spec.fills if c in df.columns
                and not isinstance(df.schema[c].dataType, StringType)]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            floating = isinstance(df.schema[c].dataType, (DoubleType, FloatType))
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            aggs.append((F.count_if(F.isnan(c)) if floating else F.lit(0).cast("bigint"))
                        .alias(f"nan_{c}"))
        counts = df.agg(*aggs)
        rows = counts.select(
            F.lit(name).alias("dataset"), "rows",
            F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"n_{c}").alias("nulls"),
                                        F.col(f"nan_{c}").alias("nans"),
                                        F.lit(str(spec.fills[c])).alias("default"))
                               for c in cols])))
        parts.append(rows)
    out = reduce(DataFrame.unionByName, parts)
    return out.select("dataset", "column", "rows", "nulls", "nans",
                      (F.col("nulls") + F.col("nans")).alias("filled"), "default")


def encoding_fallback_report(datasets: dict[str, DataFrame], spec: FeatureSpec) -> DataFrame:
    """Raw category values the fixed encodings do not know (silently coded 0), with counts."""
    known = {c: list(v) for c, v in spec.binary.items()}
    known.update({c: [v for v, _ in m] for c, m in spec.ordinal.items()})
    parts = []
    for name, df in datasets.items():
        cols = [c for c in known if c in df.columns]
        unknown = df.select(_stack([(c, F.col(c)) for c in cols], ("column", "raw_value")))
        cond = reduce(lambda a, b: a | b,
                      [(F.col("column") == c) & ~F.coalesce(F.col("raw_value").isin(known[c]),
                                                           F.lit(False))
                       for c in cols])
        parts.append(unknown.filter(cond).select(F.lit(name).alias("dataset"), "column",
                                                 "raw_value"))
    out = reduce(DataFrame.unionByName, parts)
    return out.groupBy("dataset", "column", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
