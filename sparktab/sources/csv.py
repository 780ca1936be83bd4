"""CSV at the edges of the pipeline: raw inputs in, processed tables and exports out."""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """The files at ``path``, those with the same header line together."""
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("at"),
        F.rtrim("value").alias("header"))
    # only the first split of a file begins at 0, and its rows are read in order
    headers = lines.where("at = 0").groupBy("file").agg(F.first("header").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files"))
    return [[unquote(file) for file in row["files"]]        # paths are listed as addresses
            for row in groups.orderBy("files").toLocalIterator()]


def read_csv(spark: SparkSession, path: str, types: dict[str, str]) -> DataFrame:
    """The columns of a headed CSV file or folder that ``types`` names, in its order.

    Columns are found by the header of each file, whatever their order there. Columns that no
    file has are left out, those that only some have are NULL for the others, and values that do
    not fit their type become NULL.
    """
    parts = []
    for files in files_by_header(spark, path) or [path]:
        text = spark.read.option("header", True).csv(files)
        parts.append(text.select(*[F.col(f"`{c}`").try_cast(t).alias(c) for c, t in types.items()
                                   if c in text.columns]))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.select(*[c for c in types if c in rows.columns])


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with a headed CSV folder.

    Parallel part files by default; ``single_file`` funnels everything through one task and
    is only meant for small outputs.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)
