"""Jobs that train models on earlier runs and score the slices of later runs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from sliceload.monitoring import models
from sliceload.monitoring.runs import SLICE_KEY
from sliceload.sources.tables import read_tables
from sliceload.storage import materialize
from sliceload.workspace import Workspace

logger = logging.getLogger(__name__)

# Time-based train/test split. Later runs are scored, and their events are used only for evaluation.
EARLIER = "started_at < TIMESTAMP_NTZ '2025-10-01 00:00:00'"
LATER = f"NOT {EARLIER}"


def _save_and_reload_model(
    workspace: Workspace, model: models.LinearModel
) -> models.LinearModel:
    model.save(workspace.path("model"))
    return models.LinearModel.load(workspace.spark, workspace.path("model"))


def _log_model_quality(workspace: Workspace, name: str, metrics_df: DataFrame) -> None:
    metrics = metrics_df.first().asDict()
    logger.info("%s on later runs: %s", name, metrics)
    workspace.audit.run("load_audit", name).note("quality", **metrics)


def slice_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration in seconds of each test slice and log model and baseline errors."""
    workspace = Workspace.fresh(spark, "durations")
    slices, runs, events = read_tables(
        spark, data_dir, "run_slices", "copy_runs", "load_audit"
    )
    features_df = models.build_slice_features(slices, runs)
    labeled_df = materialize(models.with_duration_labels(features_df, events))
    model = _save_and_reload_model(
        workspace, models.fit_duration_model(labeled_df.where(EARLIER))
    )
    metrics_df = models.evaluate_duration_model(
        model, labeled_df.where(EARLIER), labeled_df.where(LATER)
    )
    _log_model_quality(workspace, "duration model", metrics_df)
    return model.with_seconds(features_df.where(LATER)).select(
        *SLICE_KEY, "predicted_seconds"
    )


def slice_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the failure risk of each test slice and log the model's ranking quality."""
    workspace = Workspace.fresh(spark, "failures")
    slices, runs, events = read_tables(
        spark, data_dir, "run_slices", "copy_runs", "load_audit"
    )
    labeled_df = materialize(
        models.with_failure_labels(models.build_slice_features(slices, runs), events)
    )
    model = _save_and_reload_model(
        workspace, models.fit_failure_model(labeled_df.where(EARLIER))
    )
    _log_model_quality(
        workspace,
        "failure model",
        models.evaluate_failure_model(model, labeled_df.where(LATER)),
    )
    return model.with_risk(labeled_df.where(LATER)).select(*SLICE_KEY, "risk")
