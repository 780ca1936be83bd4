"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
from pyspark.sql import functions as F


def duck(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in Path(data_dir).glob("*.parquet"):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def count_reads(df, column: str):
    """``df`` and an accumulator that counts every row each time ``column`` is read."""
    reads = df.sparkSession.sparkContext.accumulator(0)

    def count(value):
        reads.add(1)
        return value

    counted = F.udf(count, df.schema[column].dataType).asNondeterministic()
    return df.withColumn(column, counted(column)), reads


def assert_same(df, sql: str, data_dir: str) -> None:
    """Same column names, same multiset of rows (doubles rounded to six places)."""
    cols, expected = duck(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    got = sorted(rows_of(df), key=repr)
    want = sorted([tuple(_norm(v) for v in r) for r in expected], key=repr)
    assert len(got) == len(want), (len(got), len(want))
    assert got == want, next((g, w) for g, w in zip(got, want) if g != w)
