"""Parse landed CSV files (one row per file: path and bytes) into typed passenger rows.

Everything is built-in Spark expressions: each file's text is split into lines with their
positions, the header is parsed once per file and carried beside its lines (no join), and
fields are cut with a CSV field pattern (double quotes may hold commas; a doubled quote is
one quote; an unclosed quote takes the rest of the line). Lines whose field count differs
from the header, or whose number fields are not numbers of their type, are set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktab.sources.workspace import materialize

# one CSV field and its end, matched back to back over the line plus a line feed: a quoted
# field (group 1 its content, ended by a quote not followed by another quote, any text after
# that quote in group 2, or unclosed up to the line end), else a plain field (group 3).
# Possessive repeats are loops, so a field of any length needs no deeper stack.
FIELD_PATTERN = r'\G(?:"((?:[^"\n]++|"")*+)(?:"([^,\n]*+))?|([^,\n]*+))[,\n]'

# output columns of an accepted line, with their types
PASSENGER_FIELDS = (
    ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
    ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
)

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
MISSING_TEXT = ("", "NA", "nan")


def split_fields(line: Column) -> Column:
    """The line's fields, unquoted: array<string>."""
    text = F.concat(line, F.lit("\n"))
    quoted, after, plain = [F.regexp_extract_all(text, F.lit(FIELD_PATTERN), i) for i in (1, 2, 3)]
    parts = F.arrays_zip(quoted.alias("q"), after.alias("a"), plain.alias("p"))
    return F.transform(parts, lambda x: F.concat(F.regexp_replace(x["q"], '""', '"'), x["a"],
                                                 x["p"]))


def file_lines(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """One row per non-empty line after the header: path, line_number (header is 1), the
    line's text without its line end, the line's fields and the file's header fields, and what
    else is known of the file."""
    known = [c for c in files.columns if c not in (path, content)]
    text = F.regexp_replace(F.decode(F.col(content), "UTF-8"), "^﻿", "")
    per_file = files.select(*known, F.col(path).alias("path"),
                            F.split(text, "\n", -1).alias("_lines"))
    per_file = per_file.withColumn(
        "header", split_fields(F.regexp_replace(F.element_at("_lines", 1), "\r$", "")))
    lines = per_file.select(*known, "path", "header",
                            F.posexplode("_lines").alias("_pos", "_raw"))
    lines = lines.select(*known, "path", "header", (F.col("_pos") + 1).cast("int").alias("line_number"),
                         F.regexp_replace("_raw", "\r$", "").alias("line"))
    lines = lines.filter((F.col("line_number") > 1) & (F.col("line") != ""))
    # a large file arrives as one row; spread its lines over tasks before parsing them
    lines = lines.repartition("path", "line_number")
    return lines.withColumn("fields", split_fields(F.col("line")))


def _raw_field(name: str) -> Column:
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _number_ok(raw: Column, dtype: str) -> Column:
    missing = raw.isNull() | raw.isin(*MISSING_TEXT)
    pattern = DECIMAL_TEXT if dtype == "double" else INTEGER_TEXT
    fits = raw.rlike(pattern) & raw.try_cast(dtype).isNotNull()
    return missing | fits


def _typed(raw: Column, dtype: str) -> Column:
    if dtype == "string":
        return F.when(raw != "", raw)
    value = F.when(raw.isNull() | raw.isin("", "NA"), F.lit(None).cast(dtype))
    if dtype == "double":
        value = value.when(raw == "nan", F.lit(float("nan")))
    else:
        value = value.when(raw == "nan", F.lit(None).cast(dtype))
    return value.otherwise(raw.try_cast(dtype))


def checked_lines(files: DataFrame, fields=PASSENGER_FIELDS, **more: Column) -> DataFrame:
    """Every data line with its typed values and ``reason``: NULL (accepted), 'field_count'
    or 'bad_number'. ``more`` adds columns over ``header`` and what is known of the file. Lines are
    parsed once; callers that read the result more than once should materialize it."""
    # As the output of a generator, a line is cut and its fields are found once: a filter on the
    # outcome can then not be pushed below, where it would repeat that for every use of a field.
    lines = file_lines(files).select("*", F.inline(F.array(F.struct(
        (F.size("fields") == F.size("header")).alias("_whole"),
        *[_raw_field(n).alias(f"_raw_{n}") for n, _ in fields]))))
    raws = {n: F.col(f"_raw_{n}") for n, _ in fields}
    numbers = [_number_ok(raws[n], t) for n, t in fields if t != "string"]
    all_ok = numbers[0]
    for c in numbers[1:]:
        all_ok = all_ok & c
    reason = (F.when(~F.col("_whole"), F.lit("field_count"))
               .when(~all_ok, F.lit("bad_number")))
    return lines.select("path", "line_number", "line", reason.alias("reason"),
                        *[_typed(raws[n], t).alias(n) for n, t in fields],
                        *[c.alias(n) for n, c in more.items()])


def accepted_rows(checked: DataFrame, fields=PASSENGER_FIELDS) -> DataFrame:
    """Typed rows of accepted lines, keyed by path and line number."""
    return checked.filter(F.col("reason").isNull()) \
        .select("path", "line_number", *[n for n, _ in fields])


def rejected_lines(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNotNull()) \
        .select("path", "line_number", "reason", "line")


def manifest(files: DataFrame, path: str = "path", content: str = "content") -> DataFrame:
    """Each file's path, byte size and md5, and how many files share that md5.

    The content is reduced to (size, md5) before anything is grouped, so the count of
    identical files moves only those small rows.
    """
    ids = files.select(F.col(path).alias("path"), F.length(content).cast("bigint").alias("size"),
                       F.md5(F.col(content)).alias("md5"))
    ids = materialize(ids)      # so that the contents are read and hashed once
    copies = ids.groupBy("md5").agg(F.count(F.lit(1)).alias("copies"))
    return ids.join(copies, "md5").select("path", "size", "md5", "copies")
