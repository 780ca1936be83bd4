"""Landed CSV parsing, checked against a line-by-line parse with Python's csv module."""

import csv
import math
import re

import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from oracle import assert_same
from sparktab.operators import landing
from sparktab.plans import landing as lp

TYPES = dict(landing.PASSENGER_FIELDS)
INT_RE = re.compile(landing.INTEGER_TEXT)
DEC_RE = re.compile(landing.DECIMAL_TEXT)


def _number(raw, dtype):
    if raw in ("", "NA"):
        return True, None
    if raw == "nan":
        return True, float("nan") if dtype == "double" else None
    if dtype == "double":
        return (bool(DEC_RE.match(raw)), float(raw) if DEC_RE.match(raw) else None)
    if not INT_RE.match(raw):
        return False, None
    v = int(raw)
    limit = 2 ** 63 if dtype == "bigint" else 2 ** 31
    return (-limit <= v < limit), v


def brute_force(files):
    accepted, rejected = [], []
    for path, content in files:
        text = content.decode("utf-8")
        if text.startswith("﻿"):
            text = text[1:]
        lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
        header = next(csv.reader([lines[0]]))
        for i, line in enumerate(lines[1:], start=2):
            if line == "":
                continue
            fields = next(csv.reader([line])) if line else []
            if len(fields) != len(header):
                rejected.append((path, i, "field_count", line))
                continue
            row, ok = {}, True
            for name, dtype in landing.PASSENGER_FIELDS:
                raw = fields[header.index(name)] if name in header else None
                if dtype == "string":
                    row[name] = raw if raw else None
                    continue
                if raw is None:
                    row[name] = None
                    continue
                good, value = _number(raw, dtype)
                ok &= good
                row[name] = value
            if ok:
                accepted.append((path, i, *[row[n] for n, _ in landing.PASSENGER_FIELDS]))
            else:
                rejected.append((path, i, "bad_number", line))
    return accepted, rejected


def _norm(rows):
    return sorted((tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in rows), key=repr)


def _spark_rows(df):
    return _norm([tuple(r) for r in df.collect()])


def test_landing_matches_line_by_line_parse(spark, odd_dir):
    files = [(r["path"], r["content"]) for r in
             pq.read_table(f"{odd_dir}/raw_files.parquet").to_pylist()]
    want_ok, want_bad = brute_force(files)
    raw = spark.read.parquet(f"{odd_dir}/raw_files.parquet")
    checked = landing.checked_lines(raw)
    assert _spark_rows(landing.accepted_rows(checked)) == _norm(want_ok)
    assert _spark_rows(landing.rejected_lines(checked)) == _norm(want_bad)


def test_a_filter_on_accepted_lines_does_not_cut_them_again(spark):
    # a made-up landed file
    files = spark.createDataFrame([("a.csv", bytearray(b"PassengerId,Age\n1,22\n2,old\n"))],
                                  "path string, content binary")
    rows = landing.accepted_rows(landing.checked_lines(files))
    assert [(r["PassengerId"], r["Age"]) for r in rows.collect()] == [(1, 22.0)]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # three patterns cut the header, three the lines
    assert plan.count("regexp_extract_all") == 6


def test_manifest_matches_reference_sql(spark, odd_dir):
    assert_same(lp.file_manifest(spark, odd_dir), lp.FILE_MANIFEST_SQL, odd_dir)


field = st.one_of(st.text(alphabet='ab ,"x1', max_size=6), st.just(""), st.just('""'))


@settings(max_examples=60, deadline=None)
@given(st.lists(field, min_size=1, max_size=5))
def test_field_split_agrees_with_csv_module(spark, values):
    # made-up lines, including stray and unbalanced quotes
    line = ",".join(values)
    want = next(csv.reader([line])) if line else [""]
    df = spark.createDataFrame([(line,)], "line string")
    got = df.select(landing.split_fields(df.line).alias("f")).first()["f"]
    assert got == want


def test_ingest_job_over_a_landing_folder(spark, tmp_path):
    # made-up landed files: one good train file with a BOM and CRLF, one test file with a
    # short line and a word in a number field
    train = ("﻿PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,"
             "Embarked\r\n1,1,3,\"Doe, Mr. A\",male,22.0,1,0,A/5,7.25,,S\r\n").encode()
    test = ("PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\n"
            "2,1,\"Roe, Mrs. B\",female,NA,0,0,PC 1,71.5,C85,C\n"
            "3,2,\"Short\",male\n"
            "4,3,\"Poe, Mr. C\",male,30 yrs,0,0,X,8.0,,Q\n").encode()
    landing_dir = tmp_path / "landing" / "dt=2026-01-01"
    landing_dir.mkdir(parents=True)
    (landing_dir / "train.csv").write_bytes(train)
    (landing_dir / "test.csv").write_bytes(test)
    out = str(tmp_path / "out")
    rows = lp.ingest_landing_job(spark, str(tmp_path / "landing"), out).collect()
    got = sorted((r["PassengerId"], r["Survived"], r["Age"], r["Cabin"]) for r in rows)
    assert got == [(1, 1, 22.0, None), (2, None, None, "C85")]
    bad = sorted((r["line_number"], r["reason"]) for r in spark.read.parquet(f"{out}/quarantine")
                 .collect())
    assert bad == [(3, "field_count"), (4, "bad_number")]
    assert spark.read.parquet(f"{out}/manifest").count() == 2


def test_landing_stream_ingests_new_files_once(spark, odd_dir, tmp_path):
    from sparktab.streaming import landing as ls

    files = pq.read_table(f"{odd_dir}/raw_files.parquet").to_pylist()
    landing_dir = tmp_path / "landing"
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def land(rows):
        for r in rows:
            target = landing_dir / r["path"]
            target.parent.mkdir(parents=True, exist_ok=True)
            target.write_bytes(r["content"])

    land(files[:3])
    ls.ingest_landing_stream_job(spark, str(landing_dir), out, ck, max_files_per_trigger=2)
    land(files[3:])
    ls.ingest_landing_stream_job(spark, str(landing_dir), out, ck, max_files_per_trigger=2)
    ls.ingest_landing_stream_job(spark, str(landing_dir), out, ck)

    want_ok, want_bad = brute_force([(r["path"], r["content"]) for r in files])
    rows = ls.landed_rows(spark, out).select(
        "path", "line_number", *[n for n, _ in landing.PASSENGER_FIELDS]).collect()
    got_ok = _norm([(r["path"].split("/landing/", 1)[1],) + tuple(r)[1:] for r in rows])
    assert got_ok == _norm(want_ok)
    bad = ls.landed_quarantine(spark, out).select("path", "line_number", "reason", "line").collect()
    assert _norm([(r["path"].split("/landing/", 1)[1],) + tuple(r)[1:] for r in bad]) == \
        _norm(want_bad)
    manifest = ls.landed_manifest(spark, out).collect()
    assert len(manifest) == len(files)
    assert max(r["copies"] for r in manifest) == 2


def test_landing_stream_takes_files_older_than_those_it_has(spark, tmp_path):
    import os
    import time

    from sparktab.sources.streams import run_to_end, stream_table
    from sparktab.streaming import landing as ls

    folder, out, ck = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "ck")
    folder.mkdir()
    month = 30 * 86_400

    def land(name, age):
        (folder / name).write_text(f"PassengerId,Name\n{len(name)},Ann\n")    # made up
        os.utime(folder / name, (time.time() - age,) * 2)

    land("new.csv", 0)
    ls.ingest_landing_stream_job(spark, str(folder), out, ck)
    land("older.csv", month)
    land("newest.csv", 0)
    ls.ingest_landing_stream_job(spark, str(folder), out, ck)
    assert sorted(r["PassengerId"] for r in ls.landed_rows(spark, out).collect()) == [7, 9, 10]

    # a stream of table files too
    table, seen = str(tmp_path / "table"), []
    for age in (0, month):
        before = set(os.listdir(table)) if os.path.isdir(table) else set()
        spark.range(age, age + 1).coalesce(1).write.mode("append").parquet(table)
        for name in set(os.listdir(table)) - before:
            os.utime(f"{table}/{name}", (time.time() - age,) * 2)
        query = stream_table(spark, table).writeStream.foreachBatch(
            lambda batch, _: seen.extend(r["id"] for r in batch.collect())).option(
            "checkpointLocation", f"{ck}-table").trigger(availableNow=True).start()
        run_to_end(query)
    assert seen == [0, month]


def test_stream_of_landed_rows_equals_the_batch(spark, odd_dir):
    from sparktab.streaming import landing as ls

    assert _spark_rows(ls.ingest_landing_stream(spark, odd_dir)) == \
        _spark_rows(lp.ingest_landing_files(spark, odd_dir))


def test_csv_files_of_one_folder_may_order_their_columns_differently(spark, tmp_path):
    from sparktab.sources.csv import read_csv

    # made-up passengers
    (tmp_path / "a.csv").write_text("PassengerId,Pclass,Age\n1,3,22.5\n")
    (tmp_path / "b.csv").write_text("Age,PassengerId,Pclass\n40,2,1\nold,3,2\n")
    (tmp_path / "c.csv").write_text("PassengerId,Fare\n4,7.5\n")
    types = {"PassengerId": "bigint", "Age": "double", "Fare": "double", "Name": "string"}
    rows = read_csv(spark, str(tmp_path), types)
    assert rows.columns == ["PassengerId", "Age", "Fare"]
    assert sorted(map(tuple, rows.collect())) == [
        (1, 22.5, None), (2, 40.0, None), (3, None, None), (4, None, 7.5)]
    (tmp_path / "one").mkdir()
    (tmp_path / "one" / "only header.csv").write_text("PassengerId,Age\n")
    assert read_csv(spark, str(tmp_path / "one"), types).count() == 0
