"""The serving job as a stream: validate requests, score the valid ones, answer in text.

The model is resolved from the registry once, when the query starts, and loaded once; each
micro-batch's answers and rejects are written under their batch id with overwrite, so a
replayed batch after a failure replaces its own output. Output is append-only per batch.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktab.functions.encoding import class_label
from sparktab.operators.features import featurize
from sparktab.operators.requests import validate
from sparktab.operators.selection import newest_in_stage
from sparktab.plans.training import DEFAULT_MODEL, train_sweep_job
from sparktab.sources.artifacts import load_model
from sparktab.sources.runlog import VERSION_KEY, VERSIONS_SCHEMA, read_log
from sparktab.sources.streams import run_to_end, stream_table
from sparktab.sources.tables import table
from sparktab.sources.workspace import run_folder
from sparktab.spec import PASSENGERS, FeatureSpec

ANSWER_SCHEMA = "request_id bigint, received_at timestamp, prediction int, prediction_label string"


def resolve_model(spark: SparkSession, registry_path: str, model_name: str, stage: str) -> str:
    """Artifact path of the newest version of ``model_name`` in ``stage`` (case ignored)."""
    versions = read_log(spark, registry_path, VERSIONS_SCHEMA, VERSION_KEY)
    row = newest_in_stage(versions.filter(F.col("model_name") == model_name), stage).first()
    if row is None:
        raise LookupError(f"no version of {model_name!r} in stage {stage!r}")
    return row["source"]


def answer(model: PipelineModel, checked: DataFrame) -> DataFrame:
    """Class and text for every valid row of validated requests (batch or stream)."""
    valid = checked.filter(F.col("reason").isNull())
    return model.transform(valid).select(
        "request_id", "received_at", F.col("prediction").cast("int").alias("prediction"),
        class_label("prediction").alias("prediction_label"))


def score_records(requests: DataFrame, registry_path: str, model_name: str, stage: str
                  ) -> DataFrame:
    """Answer a batch or streaming DataFrame of requests with the version of ``model_name``
    currently in ``stage``; the version is resolved and loaded once, here."""
    model = load_model(resolve_model(requests.sparkSession, registry_path, model_name, stage))
    return answer(model, validate(requests))


def serve_job(spark: SparkSession, requests_path: str, registry_path: str, model_name: str,
              stage: str, output_path: str, quarantine_path: str, checkpoint_path: str,
              max_files_per_trigger: int | None = None) -> None:
    """Answer every valid request with a class and its text; quarantine the rest with the
    reason. FamilySize and IsAlone are used as sent, not recomputed."""
    model = load_model(resolve_model(spark, registry_path, model_name, stage))
    checked = validate(stream_table(spark, requests_path, max_files_per_trigger))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            answer(model, batch).write.mode("overwrite").parquet(f"{output_path}/batch_id={batch_id}")
            (batch.filter(F.col("reason").isNotNull())
                  .select("request_id", "received_at", "reason", "body")
                  .write.mode("overwrite").parquet(f"{quarantine_path}/batch_id={batch_id}"))
        finally:
            batch.unpersist()

    query = (checked.writeStream.foreachBatch(each_batch)
                    .option("checkpointLocation", checkpoint_path)
                    .trigger(availableNow=True).start())
    run_to_end(query)


def answers(spark: SparkSession, output_path: str) -> DataFrame:
    return spark.read.schema(ANSWER_SCHEMA + ", batch_id int").parquet(output_path) \
        .drop("batch_id")


def serve_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model from the passengers, then serve the whole request log
    with the model's Production version; return every answer."""
    out = run_folder(spark, "serving")
    train_sweep_job(spark, f"{data_dir.rstrip('/')}/passengers.parquet", f"{out}/model_export",
                    f"{out}/train_metrics", DEFAULT_MODEL, f"{out}/runs",
                    registry_path=f"{out}/registry")
    serve_job(spark, f"{data_dir.rstrip('/')}/score_requests.parquet", f"{out}/registry",
              DEFAULT_MODEL, "Production", f"{out}/answers", f"{out}/quarantine",
              f"{out}/checkpoint")
    return answers(spark, f"{out}/answers")


def passenger_requests(passengers: DataFrame, spec: FeatureSpec = PASSENGERS) -> DataFrame:
    """A scoring request for every raw passenger row: an id of its own, the time, and the features
    as JSON. JSON has no infinite numbers; they become text, which validation rejects."""
    return featurize(passengers, spec, keep_label=False).select(
        F.monotonically_increasing_id().alias("request_id"),
        F.current_timestamp().alias("received_at"), spec.id_col, *spec.features,
        F.to_json(F.struct(*spec.features)).alias("body"))


def serve_and_compare(passengers: DataFrame, registry_path: str, model_name: str, stage: str,
                      output_path: str) -> DataFrame:
    """Serve raw passengers as a stream of requests and score the same rows in a batch.

    One row a passenger row: the served class and text (NULL for a rejected request) and the class
    from batch scoring. Requests, answers, rejects and stream state lie under ``output_path``; called
    again after a stop, it goes on with the requests already written.
    """
    spark, out = passengers.sparkSession, output_path.rstrip("/")
    passenger_requests(passengers).write.mode("ignore").parquet(f"{out}/requests")
    serve_job(spark, f"{out}/requests", registry_path, model_name, stage, f"{out}/answers",
              f"{out}/quarantine", f"{out}/checkpoint")
    asked = spark.read.parquet(f"{out}/requests")
    model = load_model(resolve_model(spark, registry_path, model_name, stage))
    batch = model.transform(asked).select("request_id", PASSENGERS.id_col,
                                          F.col("prediction").cast("int").alias("batch_prediction"))
    served = answers(spark, f"{out}/answers").select(
        "request_id", F.col("prediction").alias("served_prediction"), "prediction_label")
    return batch.join(served, "request_id", "left").select(
        PASSENGERS.id_col, "served_prediction", "prediction_label", "batch_prediction")


def serve_new_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and register a model, then serve all new passengers and compare with the batch."""
    out = run_folder(spark, "serving-passengers")
    train_sweep_job(spark, f"{data_dir.rstrip('/')}/passengers.parquet", f"{out}/model_export",
                    f"{out}/train_metrics", DEFAULT_MODEL, f"{out}/runs",
                    registry_path=f"{out}/registry")
    return serve_and_compare(table(spark, data_dir, "passengers_new"), f"{out}/registry",
                             DEFAULT_MODEL, "Production", f"{out}/serving")
