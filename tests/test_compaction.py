"""Compaction of the run log, on made-up runs: readers see the same rows whatever happens to it."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from sparktab.plans.run_metrics import merge_evaluations
from sparktab.sources import runlog
from sparktab.sources.runlog import RUN_KEY, RUNS_SCHEMA, append_rows, compact_log, read_log


def log_of(spark, path) -> list[str]:
    return sorted(map(repr, read_log(spark, path, RUNS_SCHEMA, RUN_KEY).collect()))


def add(spark, path, ids, auc, **more) -> None:
    rows = [(i, f"made-up {i}", auc) for i in ids]
    append_rows(spark.createDataFrame(rows, "run_id string, run_name string, val_auc double"), path,
                RUNS_SCHEMA, **more)


def remove(parts) -> None:
    for part in map(Path, parts):
        shutil.rmtree(part) if part.is_dir() else part.unlink(missing_ok=True)


def stored_rows(spark, path) -> int:
    files = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet")
    return files.schema("run_id string").parquet(
        path, f"{path}/{runlog.COMPACTED}").count()


@pytest.fixture()
def log(spark, tmp_path) -> str:
    path = str(tmp_path / "runs")
    add(spark, path, range(20), 0.5)
    add(spark, path, range(5), float("nan"))
    add(spark, path, range(3, 8), None)
    return path


def test_one_record_per_run_is_left(spark, log):
    before = log_of(spark, log)
    outdated = compact_log(spark, log, RUNS_SCHEMA, RUN_KEY)
    assert log_of(spark, log) == before         # with the outdated parts
    remove(outdated)
    assert log_of(spark, log) == before and stored_rows(spark, log) == len(before) == 20
    assert compact_log(spark, log, RUNS_SCHEMA, RUN_KEY) == [] and log_of(spark, log) == before


def test_later_records_replace_compacted_ones(spark, log):
    remove(compact_log(spark, log, RUNS_SCHEMA, RUN_KEY))
    add(spark, log, [1, 99], 0.9)
    add(spark, log, [2], 0.1, revision=1)       # older than what was compacted
    found = {r.run_id: r.val_auc for r in read_log(spark, log, RUNS_SCHEMA, RUN_KEY).collect()}
    assert len(found) == 21 and found["1"] == found["99"] == 0.9 and found["2"] != 0.1
    before = log_of(spark, log)
    remove(compact_log(spark, log, RUNS_SCHEMA, RUN_KEY))
    assert log_of(spark, log) == before and stored_rows(spark, log) == 21


@pytest.mark.parametrize("marks_before_stop", [0, 1])
def test_a_stopped_compaction_changes_nothing_and_is_completed(spark, log, monkeypatch,
                                                               marks_before_stop):
    before, mark, calls = log_of(spark, log), runlog._mark, []

    def stop(*args):
        if len(calls) == marks_before_stop:
            raise InterruptedError
        calls.append(mark(*args))

    monkeypatch.setattr(runlog, "_mark", stop)
    with pytest.raises(InterruptedError):
        compact_log(spark, log, RUNS_SCHEMA, RUN_KEY)
    monkeypatch.undo()
    assert log_of(spark, log) == before
    outdated = compact_log(spark, log, RUNS_SCHEMA, RUN_KEY)
    remove(outdated[::2])                       # and a stop while outdated parts are removed
    assert log_of(spark, log) == before
    remove(compact_log(spark, log, RUNS_SCHEMA, RUN_KEY))
    assert log_of(spark, log) == before and stored_rows(spark, log) == 20


def test_rows_appended_during_a_compaction_stay(spark, log, monkeypatch):
    mark = runlog._mark

    def append_first(*args):
        if args[-1] is not None:
            add(spark, log, ["meanwhile"], 0.7)
        mark(*args)

    monkeypatch.setattr(runlog, "_mark", append_first)
    remove(compact_log(spark, log, RUNS_SCHEMA, RUN_KEY))
    assert read_log(spark, log, RUNS_SCHEMA, RUN_KEY).where("run_id = 'meanwhile'").count() == 1


def test_no_log_needs_no_compaction(spark, tmp_path):
    assert compact_log(spark, str(tmp_path / "none"), RUNS_SCHEMA, RUN_KEY) == []


def test_a_logged_run_without_names_is_not_renamed(spark):
    current = runlog.conform(spark.createDataFrame([("bare",)], "run_id string"), RUNS_SCHEMA)
    updates = spark.createDataFrame([("bare", 0.5, 0.5, None), ("new", 0.5, 0.5, None)],
                                    "run_id string, test_auc double, test_f1 double, n_predictions long")
    names = {r.run_id: r.run_name for r in merge_evaluations(current, updates).collect()}
    assert names == {"bare": None, "new": "EVALUATE_ON_TEST_DATA"}
