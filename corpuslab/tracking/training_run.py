"""Tracked training runs: split, fit, evaluate, save, log and register."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from corpuslab.functions.categories import N_CLASSES
from corpuslab.ml.forest import ForestSettings
from corpuslab.operators import evaluation, runs
from corpuslab.operators import log_records as events
from corpuslab.operators.metrics import ACCURACY, TRAINING_SECONDS
from corpuslab.operators.registry import DEFAULT_MODEL_NAME, DESCRIPTION_PREFIX
from corpuslab.operators.sampling import with_split
from corpuslab.session import run_concurrently
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import ensure_min_partitions
from corpuslab.tracking.ids import new_id
from corpuslab.tracking.job_log import JobLog
from corpuslab.tracking.ledger import RunRecord
from corpuslab.tracking.store import MODEL_FOLDER, TrackingStore, save_model

MODEL_TYPE = "TextClassifier"
SAMPLE_ROWS = 100


@dataclass(frozen=True)
class TrainingDataset:
    """The input data for a training run.

    ``examples`` has a unique bigint ``row_key``, ``label``, and ``text`` or ``features``. ``rows``
    is the user-facing dataset with a flat schema, and ``order`` lists its sort columns. Columns
    prefixed with an underscore are used only for sorting.
    """

    source: str
    examples: DataFrame
    rows: DataFrame
    order: tuple[str, ...]

    @property
    def is_text(self) -> bool:
        return "text" in self.examples.columns

    @property
    def hidden(self) -> list[str]:
        return [name for name in self.order if name.startswith("_")]


@dataclass(frozen=True)
class HoldoutScores:
    """Evaluation metrics for a model on the holdout set."""

    training_samples: int
    test_samples: int
    n_correct: int

    @property
    def accuracy(self) -> float:
        return self.n_correct / self.test_samples


@dataclass(frozen=True)
class FinishedRun:
    """A completed run. ``outcomes`` has each example's ``split`` and the test set predictions."""

    run_id: int
    version: int
    forest: ForestSettings
    model: PipelineModel
    scores: HoldoutScores
    outcomes: DataFrame


def _build_run_params(
    dataset: TrainingDataset, forest: ForestSettings, n_rows: int
) -> dict[str, object]:
    columns = dataset.rows.drop(*dataset.hidden).columns
    return {
        "model_type": MODEL_TYPE,
        "use_text_features": dataset.is_text,
        "n_estimators": forest.n_trees,
        "random_state": forest.seed,
        "dataset_source": dataset.source,
        "dataset_shape": f"{n_rows}x{len(columns)}",
        "dataset_columns": columns,
    }


def build_run_record(
    dataset: TrainingDataset,
    forest: ForestSettings,
    scores: HoldoutScores,
    **extra_params: object,
) -> RunRecord:
    """Build a run record with the standard params and metrics, plus any extra params."""
    n_rows = scores.training_samples + scores.test_samples
    return {
        runs.PARAM: _build_run_params(dataset, forest, n_rows) | extra_params,
        runs.METRIC: {
            "accuracy": scores.accuracy,
            "training_samples": scores.training_samples,
            "test_samples": scores.test_samples,
            "n_classes": N_CLASSES,
        },
    }


def train_and_record(
    store: TrackingStore,
    classifier: Pipeline,
    dataset: TrainingDataset,
    experiment: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> FinishedRun:
    """Train and evaluate on a stratified 80/20 split, and record the run in the store.

    The experiment name defaults to the model name. The version is registered last, so the registry
    never references an incomplete run. Raises ``CannotSplit`` if the dataset is too
    small; like any other failure, it is logged before it propagates.
    """
    run_id, spark = new_id(), store.folder.spark
    artifacts = store.artifacts(run_id)
    forest = classifier.getStages()[-1].settings
    with JobLog(store.folder) as log, log.timed("train_and_record"):
        n_rows = dataset.examples.count()
        with _log_training(log, model_name, run_id, n_rows) as log_fields:
            with log.timed("split"):
                examples = with_split(dataset.examples, "row_key", "label", forest.seed)
                train, test = (
                    examples.filter(col("split") == split)
                    for split in ("train", "test")
                )
            with log.timed("fit"):
                model = classifier.fit(ensure_min_partitions(train))
            with log.timed("evaluate"):
                results = _evaluate_holdout(
                    model, ensure_min_partitions(test), artifacts
                )
                n_test, n_correct = results.agg(count("*"), count_if("correct")).first()
            scores = HoldoutScores(n_rows - n_test, n_test, n_correct)
            n_fitted = min(scores.training_samples, forest.max_training_rows)
            log_fields.update(accuracy=scores.accuracy, fitted_rows=n_fitted)

        with log.timed("record"):
            records = {run_id: build_run_record(dataset, forest, scores)}
            run_concurrently(
                spark,
                lambda: save_model(model, artifacts),
                lambda: _write_evaluation_reports(
                    results.withColumn("run_id", lit(run_id)), artifacts
                ),
                lambda: _export_dataset(dataset, artifacts),
                lambda: _write_model_info(
                    store.ledger.log(experiment or model_name, records), artifacts
                ),
            )
            description = f"{DESCRIPTION_PREFIX}{scores.accuracy:.4f}"
            version = store.registry.register(model_name, run_id, description)

    train_outcomes = train.select("row_key", "split", col("label").alias("true_label"))
    test_outcomes = results.select(
        "row_key",
        lit("test").alias("split"),
        "true_label",
        "predicted_label",
        "correct",
    )
    outcomes = test_outcomes.unionByName(train_outcomes, allowMissingColumns=True)
    return FinishedRun(run_id, version, forest, model, scores, outcomes)


def fit_and_record(
    store: TrackingStore,
    classifier: Pipeline,
    dataset: TrainingDataset,
    experiment: str | None = None,
    model_name: str = DEFAULT_MODEL_NAME,
) -> tuple[int, PipelineModel]:
    """Train without a holdout set, save and record the run, and return its id and model.

    Accuracy is measured on the training set. It is logged to the ledger as ``training_accuracy``,
    so that it is never compared with the holdout accuracy of other runs.
    """
    run_id = new_id()
    forest = classifier.getStages()[-1].settings
    examples = ensure_min_partitions(dataset.examples)
    is_correct = col("label") == col("predicted_label")
    with JobLog(store.folder) as log:
        n_rows = dataset.examples.count()
        with _log_training(log, model_name, run_id, n_rows) as log_fields:
            model = classifier.fit(examples)
            accuracy = model.transform(examples).filter(is_correct).count() / n_rows
            n_fitted = min(n_rows, forest.max_training_rows)
            log_fields.update(
                accuracy=accuracy, measured_on="training rows", fitted_rows=n_fitted
            )
    metrics = {
        "training_accuracy": accuracy,
        "training_samples": n_rows,
        "n_classes": N_CLASSES,
    }
    record = {
        runs.PARAM: _build_run_params(dataset, forest, n_rows),
        runs.METRIC: metrics,
    }
    run_concurrently(
        store.folder.spark,
        lambda: save_model(model, store.artifacts(run_id)),
        lambda: store.ledger.log(experiment or model_name, {run_id: record}),
    )
    return run_id, model


@contextmanager
def _log_training(
    log: JobLog, model_name: str, run_id: int, n_rows: int
) -> Iterator[dict]:
    """Log training start and end. Yields a dict of log fields, in which ``accuracy`` must be set."""
    model_tags = {"model_name": model_name, "version": str(run_id)}
    start_time = time.perf_counter()
    log.write(
        events.TRAINING_STARTED,
        **model_tags,
        model_type=MODEL_TYPE,
        dataset_size=n_rows,
    )
    try:
        yield (log_fields := {})
    except Exception as error:
        log.write(events.PREDICTION_FAILED, **model_tags, error=str(error))
        raise
    elapsed_seconds = time.perf_counter() - start_time
    log.write(
        events.TRAINING_COMPLETED,
        **model_tags,
        training_time=elapsed_seconds,
        **log_fields,
    )
    log.measure(TRAINING_SECONDS, MODEL_TYPE, elapsed_seconds)
    log.measure(ACCURACY, model_name, log_fields["accuracy"], model_tags["version"])


def _evaluate_holdout(
    model: PipelineModel, holdout_df: DataFrame, artifacts: Outputs
) -> DataFrame:
    predictions = model.transform(holdout_df).select(
        "row_key", col("label").alias("true_label"), "predicted_label"
    )
    return artifacts.csv(
        "prediction_results", evaluation.with_result_columns(predictions)
    )


def _write_evaluation_reports(predictions: DataFrame, artifacts: Outputs) -> None:
    # Safe to collect to the driver: a single run has at most one row per pair of classes.
    counts = artifacts.spark.createDataFrame(
        evaluation.confusion_counts(predictions).toArrow()
    ).coalesce(1)
    artifacts.report(
        "class_report", evaluation.classification_report(counts).coalesce(1)
    )
    artifacts.report("confusion_matrix", evaluation.dense_confusion_matrix(counts))


def _export_dataset(dataset: TrainingDataset, artifacts: Outputs) -> None:
    sample = dataset.rows.orderBy(*dataset.order).limit(SAMPLE_ROWS)
    artifacts.csv("dataset_sample", sample.drop(*dataset.hidden))
    artifacts.csv("full_dataset", dataset.rows.drop(*dataset.hidden))


def _write_model_info(entries: DataFrame, artifacts: Outputs) -> None:
    artifacts.json(
        "model_info", runs.model_info(entries, lit(artifacts.path(MODEL_FOLDER)))
    )
