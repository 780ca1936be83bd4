"""The merged training table and its history, against a replay of the files one row at a time."""

import datetime as dt
import math

import pyarrow.parquet as pq
import pytest

from sparktab.operators.landing import PASSENGER_FIELDS
from sparktab.plans import passenger_table as pt
from test_landing import brute_force

FILES = "path string, modificationTime timestamp, content binary"


def _plain(values):
    return tuple("NaN" if isinstance(v, float) and math.isnan(v) else
                 v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in values)


def _rows(df):
    return sorted((_plain(r) for r in df.collect()), key=repr)


def _made_up_files():
    # made-up files: corrections, an equal repeat, a late old file, two files of one time, a file
    # without a label, and a passenger without an id
    head = "PassengerId,Survived,Name,Age\n"
    day = lambda n: dt.datetime(2026, 3, n)
    return [("b.csv", day(2), head + "1,0,Ann,20\n2,1,Bob,nan\n,1,Nobody,3\n"),
            ("c.csv", day(4), head + "1,0,Ann,21\n1,1,Ann,22\n2,1,Bob,nan\n"),
            ("a.csv", day(4), head + "1,1,Ann,99\n3,,Cy,\n"),
            ("Z.csv", day(6), head + "2,1,bob,NA\n"),
            ("old.csv", day(1), head + "1,0,Ann,19\n3,1,Cy,5\n"),
            ("test.csv", day(9), "PassengerId,Name,Age\n1,Ann,50\n")]


def _replay(files):
    """Current rows and states by (PassengerId, time), from all files at once."""
    labelled = [(p, c) for p, _, c in files if b"Survived" in c.split(b"\n")[0]]
    times, last = {p: t for p, t, _ in files}, {}
    for path, line, *values in sorted(brute_force(labelled)[0], key=lambda r: r[:2]):
        if values[0] is not None:
            last[values[0], times[path]] = (_plain(values), path)
    current, states = {}, []
    for (who, time), (values, path) in sorted(last.items()):
        if who not in current or current[who][0] != values:
            states.append([*values, time, None])
            if who in current:
                states[-2][-1] = time
        current[who] = (values, path, time)
    return (sorted(((*v, p, t) for v, p, t in current.values()), key=repr),
            sorted(map(tuple, states), key=repr))


@pytest.fixture(params=["made_up", "odd"])
def files(request, odd_dir):
    if request.param == "made_up":
        return [(p, t, c.encode()) for p, t, c in _made_up_files()]
    return [(r["path"], r["modificationTime"].replace(tzinfo=None), r["content"])
            for r in pq.read_table(f"{odd_dir}/raw_files.parquet").to_pylist()]


def test_any_order_of_merging_gives_the_same_table_and_history(spark, scratch, files):
    current, states = _replay(files)
    half = len(files) // 2
    utc = lambda rows: [(p, t.replace(tzinfo=dt.timezone.utc), c) for p, t, c in rows]
    for name, steps in {"once": [files], "late": [files[half:], files[:half], files[1:]]}.items():
        store = f"{scratch}/{name}"
        for step in steps:
            pt.merge_files(spark.createDataFrame(utc(step), FILES), store)
        assert _rows(pt.current_passengers(spark, store)) == current
        assert _rows(pt.passenger_history(spark, store)) == states


def test_the_table_of_an_earlier_time(spark, scratch):
    files = [(p, t, c.encode()) for p, t, c in _made_up_files()]
    pt.merge_files(spark.createDataFrame(
        [(p, t.replace(tzinfo=dt.timezone.utc), c) for p, t, c in files], FILES), scratch + "/all")
    at = dt.datetime(2026, 3, 3)
    past = pt.current_passengers(spark, scratch + "/all", at.replace(tzinfo=dt.timezone.utc))
    assert _rows(past) == _replay([f for f in files if f[1] <= at])[0]
    names = [n for n, _ in PASSENGER_FIELDS]
    valid = pt.passenger_history(spark, scratch + "/all").where(
        "valid_from <= '2026-03-03' and (valid_to is null or valid_to > '2026-03-03')")
    assert _rows(valid.select(names)) == _rows(past.select(names))
