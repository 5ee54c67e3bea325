"""An end-to-end job that trains, scores and builds reports from its own logs and metric events."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from corpuslab.ml import classifiers
from corpuslab.ml.forest import MAX_TRAINING_ROWS
from corpuslab.operators import datasets
from corpuslab.operators.log_reports import DOWNLOAD, UPLOAD
from corpuslab.operators.registry import DEFAULT_MODEL_NAME
from corpuslab.plans import logs, metrics, scoring
from corpuslab.session import run_concurrently
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.storage import materialized
from corpuslab.sources.tables import read_table, ensure_min_partitions
from corpuslab.tracking.job_log import JobLog
from corpuslab.tracking.scoring_log import request_lines
from corpuslab.tracking.store import TrackingStore
from corpuslab.tracking.training_run import TrainingDataset, fit_and_record


def train_score_monitor(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Publish the usable feature rows, train on them, score all requests and write reports.

    The output location is a tracking store, to which the job writes ``dataset``, ``responses`` and
    a run. Each step appends to the store's log lines and metric events, so the four ``reports``
    (invocations, predictions, transfers and metrics) cover all runs in the store. Returns the log
    lines for each request.
    """
    store = TrackingStore(Outputs(spark, output))
    dataset = _publish_dataset(
        read_table(spark, data_dir, "feature_rows"), store.folder
    )
    classifier = classifiers.feature_classifier(max_training_rows)
    run_id, model = fit_and_record(store, classifier, dataset, experiment, model_name)
    requests = ensure_min_partitions(read_table(spark, data_dir, "inference_requests"))
    responses = scoring.respond(requests, model, store.folder, model_name, str(run_id))
    _write_reports(store.folder)
    return request_lines(responses).select(
        "request_id",
        "line_number",
        "event",
        "event_size",
        "prediction",
        "error",
        "line",
    )


def _publish_dataset(df: DataFrame, outputs: Outputs) -> TrainingDataset:
    """Upload the usable rows as CSV and read them back as a training dataset."""
    location = outputs.path("dataset")
    columns = datasets.feature_columns(df)
    usable = (
        datasets.with_feature_vector(df)
        .filter("usable")
        .select("row_id", "target", *columns)
    )
    with JobLog(outputs) as log:
        with log.transfer(UPLOAD, location):
            uploaded = outputs.csv("dataset", usable)
        with log.transfer(DOWNLOAD, location):
            downloaded = materialized(ensure_min_partitions(uploaded))
    return TrainingDataset(
        location, classifiers.feature_examples(downloaded), downloaded, ("row_id",)
    )


def _write_reports(outputs: Outputs) -> None:
    spark, store_dir = outputs.spark, outputs.location
    reports = {
        "invocation_summary": logs.invocation_summary(spark, store_dir),
        "prediction_mix": logs.prediction_mix(spark, store_dir),
        "storage_transfers": logs.storage_transfers(spark, store_dir),
        "export_metric_families": metrics.export_metric_families(
            spark, store_dir, store_dir
        ),
    }
    run_concurrently(
        spark, *(partial(outputs.report, name, df) for name, df in reports.items())
    )
