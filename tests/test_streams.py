"""Streaming jobs: results equal the batch statement, and a restart from the checkpoint
after new input arrives neither loses nor repeats rows."""

import pyarrow.parquet as pq
import pytest

from oracle import assert_same
from sparktab.streaming import requests as rs


def _split_requests(src: str, dest: str, parts: int) -> list[str]:
    table = pq.read_table(f"{src}/score_requests.parquet")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        p = f"{dest}/part-{i}.parquet"
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


@pytest.mark.parametrize("job,read,sql", [
    (rs.dedup_job, rs.deduplicated, rs.REQUEST_DEDUP_STREAM_SQL),
    (rs.hourly_counts_job, rs.hourly_counts, rs.REQUEST_COUNTS_HOURLY_SQL),
], ids=["dedup", "hourly"])
def test_restart_equals_one_run(spark, odd_dir, tmp_path, job, read, sql):
    import os
    import shutil

    landing = tmp_path / "landing"
    staged = tmp_path / "staged"
    landing.mkdir()
    staged.mkdir()
    files = _split_requests(odd_dir, str(staged), 3)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    # first run sees two files, one per micro-batch
    for f in files[:2]:
        shutil.copy(f, landing / os.path.basename(f))
    job(spark, str(landing), out, ck, max_files_per_trigger=1)
    # the third file lands while the job is down; the restart picks it up
    shutil.copy(files[2], landing / os.path.basename(files[2]))
    job(spark, str(landing), out, ck, max_files_per_trigger=1)
    # a rerun with nothing new changes nothing
    job(spark, str(landing), out, ck, max_files_per_trigger=1)
    assert_same(read(spark, out), sql, odd_dir)


def test_daily_drift_restart_equals_one_run(spark, odd_dir, tmp_path):
    import os
    import shutil

    from oracle import assert_same
    from sparktab.operators.features import featurize
    from sparktab.plans.drift import DAILY_SERVING_DRIFT_SQL
    from sparktab.spec import PASSENGERS
    from sparktab.streaming import drift as ds

    landing, staged = tmp_path / "landing", tmp_path / "staged"
    landing.mkdir()
    staged.mkdir()
    files = _split_requests(odd_dir, str(staged), 3)
    base = featurize(spark.read.parquet(f"{odd_dir}/passengers.parquet"), PASSENGERS,
                     keep_label=False)
    out, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    for f in files[:2]:
        shutil.copy(f, landing / os.path.basename(f))
    ds.daily_counts_job(spark, str(landing), base, out, ck, max_files_per_trigger=1)
    shutil.copy(files[2], landing / os.path.basename(files[2]))
    ds.daily_counts_job(spark, str(landing), base, out, ck, max_files_per_trigger=1)
    assert_same(ds.daily_drift(spark, base, out), DAILY_SERVING_DRIFT_SQL, odd_dir)


def test_bounded_state_options_keep_results_when_nothing_is_too_late(spark, odd_dir, tmp_path):
    from oracle import assert_same
    from sparktab.operators.features import featurize
    from sparktab.plans.drift import DAILY_SERVING_DRIFT_SQL
    from sparktab.spec import PASSENGERS
    from sparktab.streaming import drift as ds

    src = f"{odd_dir}/score_requests.parquet"
    rs.dedup_job(spark, src, str(tmp_path / "u"), str(tmp_path / "uck"),
                 allowed_lateness="3650 days")
    assert_same(rs.deduplicated(spark, str(tmp_path / "u")), rs.REQUEST_DEDUP_STREAM_SQL, odd_dir)
    rs.hourly_counts_job(spark, src, str(tmp_path / "h"), str(tmp_path / "hck"),
                         allowed_lateness="3650 days")
    assert_same(rs.hourly_counts(spark, str(tmp_path / "h")), rs.REQUEST_COUNTS_HOURLY_SQL,
                odd_dir)
    base = featurize(spark.read.parquet(f"{odd_dir}/passengers.parquet"), PASSENGERS,
                     keep_label=False)
    ds.daily_counts_job(spark, src, base, str(tmp_path / "d"), str(tmp_path / "dck"),
                        allowed_lateness="3650 days")
    assert_same(ds.daily_drift(spark, base, str(tmp_path / "d")), DAILY_SERVING_DRIFT_SQL, odd_dir)
