"""End-to-end jobs: training sweep, evaluation, serving stream, preprocessing, exports."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from sparktab.operators import models as mdl
from sparktab.operators.requests import rejected_requests, valid_requests
from sparktab.plans import preprocess, run_metrics, training
from sparktab.sources.runlog import RUN_KEY, RUNS_SCHEMA, VERSION_KEY, VERSIONS_SCHEMA, read_log
from sparktab.streaming import serve


@pytest.fixture(scope="module")
def sweep(spark, sf_mid, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("sweep"))
    board = training.train_sweep_job(
        spark, f"{sf_mid}/passengers.parquet", f"{out}/export", f"{out}/metrics",
        "survival-test", f"{out}/runs", registry_path=f"{out}/registry").collect()
    return out, board


def test_sweep_measures_three_candidates_and_exports_the_best(spark, sweep):
    out, board = sweep
    assert [r["algorithm"] for r in sorted(board, key=lambda r: r["candidate_order"])] == \
        ["LogReg", "RandomForest", "GBT"]
    assert sum(r["is_best"] for r in board) == 1
    assert all(r["val_auc"] >= 0.70 for r in board)
    best = max(board, key=lambda r: (r["val_auc"], r["val_f1"], -r["candidate_order"]))
    assert best["is_best"]
    record = spark.read.json(f"{out}/metrics").first()
    assert record["best_model"] == best["algorithm"]
    runs = read_log(spark, f"{out}/runs", RUNS_SCHEMA, RUN_KEY).collect()
    assert sorted(r["run_name"] for r in runs) == ["DEV_GBT", "DEV_LogReg", "DEV_RandomForest"]
    versions = read_log(spark, f"{out}/registry", VERSIONS_SCHEMA, VERSION_KEY).collect()
    assert [(v["version"], v["current_stage"]) for v in versions] == [(1, "Production")]


def test_registration_gate(spark, sweep, tmp_path):
    out, _ = sweep
    reg, runs = str(tmp_path / "registry"), f"{out}/runs"
    shutil.copytree(f"{out}/registry", reg)
    prod = read_log(spark, reg, VERSIONS_SCHEMA, VERSION_KEY).first()
    logged = read_log(spark, runs, RUNS_SCHEMA, RUN_KEY).filter(F.col("run_id") == prod["run_id"]) \
        .first()["val_auc"]
    training.register_winner(spark, reg, runs, "survival-test", "r-low", logged - 0.01, "p2")
    training.register_winner(spark, reg, runs, "survival-test", "r-same", logged, "p3")
    stages = {v["version"]: v["current_stage"]
              for v in read_log(spark, reg, VERSIONS_SCHEMA, VERSION_KEY).collect()}
    assert stages == {1: "Production", 2: "Staging", 3: "Staging"}


def test_evaluation_without_label_counts_predictions(spark, sweep, sf_mid, tmp_path):
    out, _ = sweep
    rec = training.evaluate_job(spark, f"{sf_mid}/passengers_new.parquet", f"{out}/export",
                                str(tmp_path / "m"), str(tmp_path / "p"), str(tmp_path / "runs"))
    n = spark.read.parquet(f"{sf_mid}/passengers_new.parquet").count()
    assert rec.first()["n_predictions"] == n
    export = spark.read.option("header", True).schema(run_metrics.EXPORT_SCHEMA) \
        .csv(str(tmp_path / "p")).collect()
    assert len(export) == n
    for r in export[:200]:
        p0, p1 = map(float, r["probability_str"].strip("[]").split(","))
        assert abs(p0 + p1 - 1) < 1e-9 and r["prediction"] == (1.0 if p1 > 0.5 else 0.0)
    logged = read_log(spark, str(tmp_path / "runs"), RUNS_SCHEMA, RUN_KEY).first()
    assert logged["run_name"] == "EVALUATE_ON_TEST_DATA" and logged["n_predictions"] == n


def test_evaluation_with_label_reports_auc_and_f1(spark, sweep, sf_mid, tmp_path):
    out, _ = sweep
    rec = training.evaluate_job(spark, f"{sf_mid}/passengers.parquet", f"{out}/export",
                                str(tmp_path / "m"), str(tmp_path / "p")).first()
    labelled = spark.read.parquet(f"{sf_mid}/passengers.parquet") \
        .filter(F.col("Survived").isin(0, 1)).count()
    assert rec["n_labelled"] == labelled
    assert rec["test_auc"] >= 0.70 and 0 <= rec["test_f1"] <= 1


def test_logistic_reload_keeps_predictions(spark, sf_small, tmp_path):
    fresh = training.fit_single(spark, sf_small, mdl.logistic())
    reloaded = training.fit_single(spark, sf_small, mdl.logistic(), model_dir=str(tmp_path / "m"))
    key = ["PassengerId", "probability"]
    a = sorted(tuple(r) for r in fresh.select(*key).collect())
    b = sorted(tuple(r) for r in reloaded.select(*key).collect())
    assert a == b


def test_serving_stream_restart_equals_batch(spark, sweep, sf_mid, tmp_path):
    out, _ = sweep
    table = pq.read_table(f"{sf_mid}/score_requests.parquet")
    landing = tmp_path / "requests"
    landing.mkdir()
    step = table.num_rows // 3 + 1
    parts = [table.slice(i * step, step) for i in range(3)]
    answers, quarantine, ck = (str(tmp_path / n) for n in ("answers", "quarantine", "ck"))
    args = (f"{out}/registry", "survival-test", "production", answers, quarantine, ck)
    for i, part in enumerate(parts):
        pq.write_table(part, str(landing / f"part-{i}.parquet"))
        serve.serve_job(spark, str(landing), *args, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in serve.answers(spark, answers).collect())
    requests = spark.read.parquet(f"{sf_mid}/score_requests.parquet")
    model = mdl.score(PipelineModel.load(f"{out}/export"), valid_requests(requests))
    want = sorted(tuple(r) for r in model.select(
        "request_id", "received_at", F.col("prediction").cast("int"),
        F.when(F.col("prediction") == 1, "Survived").otherwise("Did not survive")).collect())
    assert got == want
    assert spark.read.parquet(quarantine).count() == rejected_requests(requests).count()


def test_preprocess_job_overwrites_and_drops_scoring_label(spark, sf_small, tmp_path):
    outs = [str(tmp_path / n) for n in ("train", "score")]
    for _ in range(2):
        preprocess.prepare(spark, f"{sf_small}/passengers.parquet",
                           f"{sf_small}/passengers_new.parquet", *outs)
    train = spark.read.option("header", True).csv(outs[0])
    score = spark.read.option("header", True).csv(outs[1])
    assert train.columns[-1] == "Survived" and "Survived" not in score.columns
    assert train.count() == spark.read.parquet(f"{sf_small}/passengers.parquet").count()


def test_probability_text_reads_back_exactly(spark, sf_small):
    preds = spark.read.parquet(f"{sf_small}/val_predictions.parquet")
    rows = run_metrics.export_predictions(preds.select("PassengerId", "prediction",
                                                       "probability")).collect()
    src = preds.select("probability").collect()
    for r, s in zip(rows, src):
        text = r["probability_str"]
        assert " " not in text
        back = [float(x) for x in text.strip("[]").split(",")]
        assert [str(x) for x in back] == [str(x) for x in s["probability"]]


def test_batch_and_stream_answers_agree(spark, sweep, sf_small, tmp_path):
    out, _ = sweep
    requests = spark.read.parquet(f"{sf_small}/score_requests.parquet")
    batch = serve.score_records(requests, f"{out}/registry", "survival-test", "Production")
    serve.serve_job(spark, f"{sf_small}/score_requests.parquet", f"{out}/registry",
                    "survival-test", "Production", str(tmp_path / "a"), str(tmp_path / "q"),
                    str(tmp_path / "ck"))
    stream = serve.answers(spark, str(tmp_path / "a"))
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, stream.collect()))


def test_folder_manifest_matches_md5sum(spark, tmp_path):
    import hashlib

    from sparktab.plans.landing import folder_manifest

    # made-up landed files, two with the same bytes
    files = {"a.csv": b"x,y\n1,2\n", "b.csv": b"x,y\n1,2\n", "c.csv": b"x\n"}
    for name, data in files.items():
        (tmp_path / name).write_bytes(data)
    got = {r["path"].rsplit("/", 1)[1]: (r["size"], r["md5"], r["copies"])
           for r in folder_manifest(spark, str(tmp_path)).collect()}
    assert got == {n: (len(d), hashlib.md5(d).hexdigest(), 2 if n != "c.csv" else 1)
                   for n, d in files.items()}


@pytest.mark.parametrize("query", [training.train_logistic, training.train_forest,
                                   training.train_boosted],
                         ids=["logistic", "forest", "boosted"])
def test_candidate_learns_the_label_on_held_out_rows(spark, sf_mid, query):
    from sparktab.operators import metrics

    scored = query(spark, sf_mid)
    assert scored.columns == ["PassengerId", "Survived", "probability", "prediction"]
    rows = scored.collect()
    assert len(rows) >= 500
    assert all(r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0) for r in rows)
    auc = metrics.roc_auc(scored, "Survived", "probability").first()["auc"]
    assert auc >= 0.70
    if query is training.train_forest:
        again = sorted(tuple(r) for r in query(spark, sf_mid).collect())
        assert again == sorted(tuple(r) for r in rows)


def test_preprocess_train_evaluate_chain(spark, sf_small, tmp_path):
    from sparktab.plans.preprocess import prepare

    out = str(tmp_path)
    prepare(spark, f"{sf_small}/passengers.parquet", f"{sf_small}/passengers_new.parquet",
            f"{out}/train_csv", f"{out}/score_csv")
    board = training.train_sweep_job(spark, f"{out}/train_csv", f"{out}/export",
                                     f"{out}/metrics", "chain", f"{out}/runs", processed=True)
    assert board.count() == 3
    rec = training.evaluate_job(spark, f"{out}/score_csv", f"{out}/export", f"{out}/eval",
                                f"{out}/predictions", processed=True).first()
    assert rec["n_predictions"] == spark.read.parquet(f"{sf_small}/passengers_new.parquet").count()


def test_command_line_preprocess(spark, sf_small, tmp_path):
    from sparktab.__main__ import main

    main(["preprocess", "--train-in", f"{sf_small}/passengers.parquet",
          "--test-in", f"{sf_small}/passengers_new.parquet",
          "--train-out", str(tmp_path / "train"), "--test-out", str(tmp_path / "test")])
    assert spark.read.option("header", True).csv(str(tmp_path / "test")).count() == \
        spark.read.parquet(f"{sf_small}/passengers_new.parquet").count()


def test_registered_version_points_at_its_own_artifact(spark, sweep):
    out, _ = sweep
    version = read_log(spark, f"{out}/registry", VERSIONS_SCHEMA, VERSION_KEY).first()
    run = read_log(spark, f"{out}/runs", RUNS_SCHEMA, RUN_KEY) \
        .filter(F.col("run_id") == version["run_id"]).first()
    assert version["source"] == run["model_path"] != f"{out}/export"
