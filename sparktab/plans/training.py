"""Training, evaluation and export jobs: the candidate sweep, per-candidate fits, and the
batch evaluation of an exported model.

Fitting is MLlib's; the split is keyed (independent of layout); the training part is
persisted once for all candidates and released afterwards. Only bounded summaries (one
metric row per candidate) reach the driver, to decide which model to export.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparktab.operators import metrics
from sparktab.operators import models as mdl
from sparktab.operators.features import featurize
from sparktab.operators.sampling import keyed_split
from sparktab.plans.preprocess import read_processed, read_raw
from sparktab.plans.run_metrics import EXPORT_SCHEMA, export_predictions
from sparktab.sources.artifacts import load_model, save_model, write_metrics
from sparktab.sources.csv import write_csv
from sparktab.sources.runlog import (RUN_KEY, RUNS_SCHEMA, VERSION_KEY, VERSIONS_SCHEMA,
                                     append_rows, conform, read_log, upsert)
from sparktab.sources.workspace import materialize, run_folder
from sparktab.spec import PASSENGERS, FeatureSpec

DEFAULT_MODEL = "passenger-survival"
LEAST_PARTITIONS, ROWS_PER_PARTITION = 8, 100_000


def labelled_parts(raw: DataFrame, spec: FeatureSpec = PASSENGERS, seed: int = 42,
                   train_fraction: float = 0.8, processed: bool = False) -> DataFrame:
    """Featurized rows with a 0/1 label, a double ``label`` column and their keyed part;
    ``processed`` input is already featurized (the preprocessing job's output)."""
    rows = raw if processed else featurize(raw, spec, keep_label=True)
    rows = rows.filter(F.col(spec.label_col).isin(0, 1))
    rows = rows.withColumn("label", F.col(spec.label_col).cast("double"))
    return keyed_split(rows, spec.id_col, train_fraction, seed)


def laid_out(df: DataFrame, spec: FeatureSpec = PASSENGERS, partitions: int | None = None
             ) -> DataFrame:
    """The rows in ``partitions`` partitions by id, sorted; by default as many as their number
    calls for. Tree fits sample rows partition by partition, so the same data give the same trees
    on any cluster. Rows with similar features lie together: they take the same way through a
    tree, whose nodes are then still in the processor's cache."""
    partitions = partitions or max(LEAST_PARTITIONS, -(-df.count() // ROWS_PER_PARTITION))
    features = [c for c in spec.features if c in df.columns]
    return df.repartition(partitions, spec.id_col).sortWithinPartitions(*features, *df.columns)


def validation_scores(model: PipelineModel, valid: DataFrame, spec: FeatureSpec = PASSENGERS
                      ) -> DataFrame:
    """Scored validation rows: id, label, class-1 probability and predicted class."""
    scored = mdl.score(model, valid)
    return scored.select(spec.id_col, spec.label_col,
                         mdl.class1("probability").alias("probability"), "prediction")


def measure(scored: DataFrame) -> DataFrame:
    """One row: exact AUC of the class-1 raw score and positive-class F1, from one pass."""
    counts = materialize(metrics.score_counts(
        scored, "label", mdl.class1("rawPrediction"),
        more=tuple(metrics.confusion_columns(F.col("label"), F.col("prediction")))))
    auc = metrics.roc_auc_of_counts(counts)
    f1 = metrics.precision_recall_f1(counts.agg(*[F.sum(c).alias(c) for c in ("tp", "fp", "fn")]))
    return auc.crossJoin(f1).select(F.col("auc").alias("val_auc"), F.col("f1").alias("val_f1"))


def fit_single(spark: SparkSession, data_dir: str, estimator, spec: FeatureSpec = PASSENGERS,
               model_dir: str | None = None) -> DataFrame:
    """Fit one candidate on the training part and score the validation part; when
    ``model_dir`` is given, the model is saved there and the reloaded copy does the scoring."""
    rows = labelled_parts(spark.read.parquet(f"{data_dir.rstrip('/')}/passengers.parquet"), spec)
    train = laid_out(rows.filter(F.col("part") == "train"), spec)
    train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = mdl.fit(train, spec.features, estimator)
    finally:
        train.unpersist()
    if model_dir:
        save_model(model, model_dir)
        model = load_model(model_dir)
    return validation_scores(model, rows.filter(F.col("part") == "validation"), spec)


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic candidate: validation scores from the saved-and-reloaded model."""
    return fit_single(spark, data_dir, mdl.logistic(),
                      model_dir=f"{run_folder(spark, 'logistic')}/model")


def train_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest candidate (200 trees, depth 8, seed 42): validation scores."""
    return fit_single(spark, data_dir, mdl.forest(seed=42))


def train_boosted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree candidate (100 rounds, depth 5, seed 42): validation scores."""
    return fit_single(spark, data_dir, mdl.boosted(seed=42))


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def register_winner(spark: SparkSession, registry_path: str, runs_path: str, model_name: str,
                    run_id: str, auc: float | None, source: str) -> DataFrame:
    """Register the sweep winner as a new version in Staging, then promote it to Production
    (archiving the current Production versions) when it has an AUC and there is no incumbent AUC
    or a strictly smaller one. Returns the model's versions after the change."""
    runs = read_log(spark, runs_path, RUNS_SCHEMA, RUN_KEY)

    given = F.lit(auc).cast("double")
    challenger = F.when(~F.isnan(given), given)

    def merge(current: DataFrame, _updates: DataFrame) -> DataFrame:
        prod = current.filter(F.lower("current_stage") == "production")
        newest = prod.groupBy().agg(F.max(F.struct("created_at", "version", "run_id")).alias("n"))
        inc = newest.join(runs.select("run_id", "val_auc"),
                          F.col("n.run_id") == F.col("run_id"), "left") \
            .select(F.when(~F.isnan("val_auc"), F.col("val_auc")).alias("inc"))
        nxt = current.groupBy().agg(F.coalesce(F.max("version"), F.lit(0)).alias("v"))
        gate = nxt.crossJoin(inc.groupBy().agg(F.max("inc").alias("inc"))).select(
            (F.col("v") + 1).cast("int").alias("new_version"),
            F.coalesce(challenger.isNotNull() & (F.col("inc").isNull() | (challenger > F.col("inc"))),
                       F.lit(False)).alias("promote"))
        old = current.crossJoin(gate).select(
            *[c for c in current.columns if c != "current_stage"],
            F.when(F.col("promote") & (F.lower("current_stage") == "production"),
                   F.lit("Archived")).otherwise(F.col("current_stage")).alias("current_stage"))
        new = gate.select(F.lit(model_name).alias("model_name"),
                          F.col("new_version").alias("version"), F.lit(run_id).alias("run_id"),
                          F.when(F.col("promote"), F.lit("Production"))
                           .otherwise(F.lit("Staging")).alias("current_stage"),
                          F.lit(_now()).alias("created_at"), F.lit(source).alias("source"))
        return conform(old, VERSIONS_SCHEMA).unionByName(conform(new, VERSIONS_SCHEMA))

    touch = spark.range(1).select(F.lit(model_name).alias("model_name"))
    return upsert(spark, registry_path, touch, "model_name", VERSIONS_SCHEMA, VERSION_KEY, merge)


def sweep(train: DataFrame, valid: DataFrame, candidates, spec: FeatureSpec = PASSENGERS,
          scaler=None) -> list[dict]:
    """Fit each ``(name, estimator)`` on ``train`` (sharing one fitted scaler) and measure it
    on ``valid``: one dict per candidate with algorithm, order, times, val_auc, val_f1 and
    the fitted model under ``_model``. Independent candidates are fitted concurrently, so
    small fits share the cluster instead of queueing; trees share the rows joined for them."""
    scaler = scaler or mdl.fit_scaler(mdl.assembler(spec.features).transform(train))

    def fit_and_measure(order: int, name: str, estimator) -> dict:
        start = _now()
        for_trees = joined.result() if mdl.grows_trees(estimator) else None
        model = mdl.fit(train, spec.features, estimator, scaler, for_trees=for_trees)
        m = measure(mdl.score(model, valid)).first()
        return dict(algorithm=name, candidate_order=order, start_time=start, end_time=_now(),
                    val_auc=m["val_auc"], val_f1=m["val_f1"], _model=model)

    with ThreadPoolExecutor(max_workers=len(candidates) + 1) as pool:
        if any(mdl.grows_trees(estimator) for _, estimator in candidates):
            joined = pool.submit(mdl.tree_rows, train, spec.features, scaler)
        futures = [pool.submit(fit_and_measure, order, name, est)
                   for order, (name, est) in enumerate(candidates, start=1)]
        return [f.result() for f in futures]


def train_sweep_job(spark: SparkSession, input_path: str, export_path: str, metrics_path: str,
                    model_name: str, runs_path: str, registry_path: str | None = None,
                    artifacts_path: str | None = None, spec: FeatureSpec = PASSENGERS,
                    seed: int = 42, processed: bool = False,
                    partitions: int | None = None) -> DataFrame:
    """The training job.

    Featurize the labelled input, split it by key, fit the scaler once on the training part,
    then fit LogReg, RandomForest and GBT on it and measure each on the validation part
    (exact AUC of the class-1 raw score, positive-class F1). Every candidate is logged as a
    run with its model; the best (AUC, then F1, then order) overwrites ``export_path`` and
    its metrics are written to ``metrics_path`` as JSON. When ``registry_path`` is given the
    winner is registered and promoted through the gate. With ``processed`` the input is the
    preprocessing job's training output (headed CSV) instead of raw passengers. ``partitions``
    splits the rows for the fits; by default it follows from their number. Returns the sweep's
    leaderboard.
    """
    artifacts_path = artifacts_path or f"{runs_path.rstrip('/')}_artifacts"
    source = (read_processed if processed else read_raw)(spark, input_path, spec)
    rows = labelled_parts(source, spec, seed, processed=processed)
    parts = (laid_out(rows.filter(F.col("part") == part), spec, partitions)
             for part in ("train", "validation"))
    train, valid = (part.persist(StorageLevel.MEMORY_AND_DISK) for part in parts)
    try:
        asm = mdl.assembler(spec.features)
        scaler = mdl.fit_scaler(asm.transform(train))
        previous = read_log(spark, runs_path, RUNS_SCHEMA, RUN_KEY)
        sweep_id = (previous.agg(F.max("sweep_id")).first()[0] or 0) + 1

        results = sweep(train, valid, mdl.candidates(seed), spec, scaler)
        for r in results:
            r.update(run_id=uuid.uuid4().hex, model_name=model_name, sweep_id=sweep_id,
                     run_name=f"DEV_{r['algorithm']}", status="FINISHED")
            r["model_path"] = f"{artifacts_path.rstrip('/')}/{r['run_id']}"
            save_model(r["_model"], r["model_path"])
    finally:
        train.unpersist()
        valid.unpersist()

    def rank_key(r):
        auc = r["val_auc"] if r["val_auc"] is not None else float("-inf")
        return (auc, r["val_f1"] if r["val_f1"] is not None else float("-inf"),
                -r["candidate_order"])

    best = max(results, key=rank_key)
    records = spark.createDataFrame([{k: v for k, v in r.items() if k != "_model"}
                                     for r in results], RUNS_SCHEMA.replace(
        "test_auc double, test_f1 double, n_predictions bigint, ", ""))
    append_rows(records, runs_path, RUNS_SCHEMA)
    save_model(best["_model"], export_path)
    logged = read_log(spark, runs_path, RUNS_SCHEMA, RUN_KEY).filter(F.col("sweep_id") == sweep_id)
    write_metrics(logged.filter(F.col("run_id") == best["run_id"]).select(
        F.col("algorithm").alias("best_model"), "val_auc", "val_f1"), metrics_path)
    if registry_path:
        # a version points at its run's own artifact; the export is replaced by later sweeps
        register_winner(spark, registry_path, runs_path, model_name, best["run_id"],
                        best["val_auc"], best["model_path"])
    w = Window.partitionBy("sweep_id").orderBy(F.col("val_auc").desc_nulls_last(),
                                               F.col("val_f1").desc_nulls_last(),
                                               "candidate_order")
    return logged.select("algorithm", "candidate_order", "val_auc", "val_f1",
                         (F.row_number().over(w) == 1).alias("is_best"))


def train_candidate_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the passengers table into a fresh run folder."""
    out = run_folder(spark, "sweep")
    return train_sweep_job(spark, f"{data_dir.rstrip('/')}/passengers.parquet",
                           f"{out}/model_export", f"{out}/metrics", DEFAULT_MODEL,
                           f"{out}/runs", registry_path=f"{out}/registry")


def evaluate_job(spark: SparkSession, input_path: str, model_dir: str, metrics_path: str,
                 predictions_path: str, runs_path: str | None = None,
                 model_name: str = DEFAULT_MODEL, spec: FeatureSpec = PASSENGERS,
                 processed: bool = False) -> DataFrame:
    """The batch evaluation job.

    Score the featurized input with the model at ``model_dir`` and write the prediction
    export (id, class, probability text) as headed CSV. With labelled input the metrics
    record holds test_auc and test_f1 (over rows labelled 0/1) and n_labelled; without a
    label it holds n_predictions. The record is written as JSON and, when ``runs_path`` is
    given, logged as an evaluation run. With ``processed`` the input is a processed dataset
    (headed CSV, with or without the label column). Returns the metrics record.
    """
    rows = (read_processed if processed else read_raw)(spark, input_path, spec)
    has_label = spec.label_col in rows.columns
    if not processed:
        rows = featurize(rows, spec, keep_label=has_label)
    model = load_model(model_dir)
    scored = mdl.score(model, rows)
    cols = [spec.id_col, "prediction", mdl.class1("rawPrediction").alias("score"),
            mdl.as_array("probability").alias("probability")]
    if has_label:
        cols.append(F.col(spec.label_col).alias("label"))
    narrow = scored.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(export_predictions(narrow, spec.id_col), predictions_path)
        if has_label:
            record = metrics.roc_auc(narrow, "label", "score").crossJoin(
                metrics.f1(narrow, "label", "prediction")).select(
                F.col("auc").alias("test_auc"), F.col("f1").alias("test_f1"),
                (F.col("positives") + F.col("negatives")).alias("n_labelled"))
        else:
            record = metrics.prediction_count(narrow)
        write_metrics(record, metrics_path)
    finally:
        narrow.unpersist()
    schema = ("test_auc double, test_f1 double, n_labelled bigint" if has_label
              else "n_predictions bigint")
    written = spark.read.schema(schema).json(metrics_path)
    if runs_path:
        now = _now()
        append_rows(written.select(
            F.lit(uuid.uuid4().hex).alias("run_id"), F.lit(model_name).alias("model_name"),
            F.lit("EVALUATE_ON_TEST_DATA").alias("run_name"), F.lit("FINISHED").alias("status"),
            F.lit(now).alias("start_time"), F.lit(_now()).alias("end_time"), "*",
            F.lit(model_dir).alias("model_path")), runs_path, RUNS_SCHEMA)
    return written


def _trained(spark: SparkSession, data_dir: str) -> str:
    out = run_folder(spark, "evaluation")
    train_sweep_job(spark, f"{data_dir.rstrip('/')}/passengers.parquet", f"{out}/model_export",
                    f"{out}/train_metrics", DEFAULT_MODEL, f"{out}/runs")
    return out


def evaluate_exported_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export the best model, then run the evaluation job on passengers_new;
    return the prediction export as written."""
    out = _trained(spark, data_dir)
    evaluate_job(spark, f"{data_dir.rstrip('/')}/passengers_new.parquet", f"{out}/model_export",
                 f"{out}/eval_metrics", f"{out}/predictions_csv", f"{out}/runs")
    return spark.read.schema(EXPORT_SCHEMA).option("header", True).csv(f"{out}/predictions_csv")


def evaluate_on_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and export the best model, then evaluate it on all labelled passengers."""
    out = _trained(spark, data_dir)
    return evaluate_job(spark, f"{data_dir.rstrip('/')}/passengers.parquet",
                        f"{out}/model_export", f"{out}/eval_metrics", f"{out}/predictions_csv",
                        f"{out}/runs")
