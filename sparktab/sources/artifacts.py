"""Model artifacts and metric records on shared storage."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame


def save_model(model: PipelineModel, path: str) -> None:
    """Store a fitted pipeline at ``path``, replacing what was there."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    """Restore a fitted pipeline (assembler, scaler, classifier) from ``path``."""
    return PipelineModel.load(path)


def write_metrics(metrics: DataFrame, path: str) -> None:
    """Overwrite ``path`` with a metrics record (a one-row DataFrame) as JSON."""
    metrics.coalesce(1).write.mode("overwrite").json(path)
