"""Jobs that train, compare and track classifiers.

The output location is a tracking store: each job adds its runs to the store's ledger and saves
their artifacts under ``runs/<run id>``. A forest is fitted on all training rows, or on a seeded
stratified sample if they exceed ``max_training_rows``. Splitting, vocabulary fitting and
evaluation are not subject to this limit.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, replace
from functools import partial, reduce
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    size,
    to_json,
    when,
    xxhash64,
)

from corpuslab.functions.categories import N_CLASSES
from corpuslab.functions.numbers import parse_double
from corpuslab.ml import classifiers
from corpuslab.ml.forest import MAX_TRAINING_ROWS, ForestClassifier, ForestModel
from corpuslab.operators import corpus, datasets, evaluation, sampling
from corpuslab.operators.datasets import FEATURE_MODE, MALFORMED, TEXT_MODE, UNUSABLE
from corpuslab.operators.log_reports import DOWNLOAD
from corpuslab.operators.ordered import row_number, scan_groups
from corpuslab.operators.requests import N_FEATURES
from corpuslab.plans.corpus import publish_datasets
from corpuslab.plans.datasets import store_records
from corpuslab.session import run_concurrently
from corpuslab.sources import storage
from corpuslab.sources.csv_files import column_named, read_csv
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import (
    pin_scan_partitions,
    read_stop_words,
    read_table,
    create_local_dataframe,
    ensure_min_partitions,
)
from corpuslab.tracking.ids import new_id
from corpuslab.tracking.job_log import JobLog
from corpuslab.tracking.store import TrackingStore, save_model
from corpuslab.tracking.training_run import (
    TrainingDataset,
    FinishedRun,
    HoldoutScores,
    build_run_record,
    train_and_record,
)

log = logging.getLogger(__name__)

TREE_COUNT_GRID = (100, 200)
MAX_DEPTH_GRID = (5, 10, 20)

_RUN_SUMMARY_SCHEMA = """
    mode string, n_estimators int, training_samples bigint, test_samples bigint, n_classes int,
    accuracy double"""
_TRIAL_SUMMARY_SCHEMA = """
    n_estimators int, max_depth int, training_samples bigint, test_samples bigint,
    n_correct bigint, accuracy double, is_best boolean"""


def train_text_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train, evaluate, save and register the text classifier on the labelled articles."""
    articles = read_table(spark, data_dir, "articles")
    dataset = TrainingDataset(
        source=storage.join(data_dir, "articles.parquet"),
        examples=classifiers.article_examples(articles),
        rows=corpus.filter_labelled(articles),
        order=("article_id",),
    )
    classifier = classifiers.text_classifier(
        read_stop_words(spark, data_dir), max_training_rows
    )
    run = train_and_record(
        TrackingStore(Outputs(spark, output)), classifier, dataset, experiment
    )
    return run.outcomes.withColumnRenamed("row_key", "article_id")


def _build_numeric_dataset(rows: DataFrame, data_dir: str) -> TrainingDataset:
    return TrainingDataset(
        source=storage.join(data_dir, "feature_rows.parquet"),
        examples=classifiers.feature_examples(rows),
        rows=datasets.with_feature_vector(rows).filter("usable").select(*rows.columns),
        order=("row_id",),
    )


def train_feature_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train, evaluate, save and register the classifier on numeric features.

    Rows without a valid label or with a non-finite feature go to ``quarantine``.
    """
    outputs = Outputs(spark, output)
    rows = read_table(spark, data_dir, "feature_rows")
    unusable = datasets.with_feature_vector(rows).filter(~col("usable"))
    reason = when(datasets.all_finite(col("features")), "bad_label").otherwise(
        "bad_features"
    )
    outputs.table("quarantine", unusable.select(*rows.columns, reason.alias("reason")))
    classifier = classifiers.feature_classifier(max_training_rows)
    dataset = _build_numeric_dataset(rows, data_dir)
    run = train_and_record(TrackingStore(outputs), classifier, dataset, experiment)
    return run.outcomes.withColumnRenamed("row_key", "row_id")


def _build_uploaded_dataset(
    records: DataFrame, mode: str, source: str
) -> TrainingDataset:
    records = records.filter(col("mode") == mode)
    sort_keys = ("file_id", "record_no")
    if mode == TEXT_MODE:
        inputs = col("raw_text").alias("text")
        rows = records.select(*sort_keys, col("label").alias("category"), inputs)
    else:
        inputs = col("features")
        records = records.filter(
            (size(inputs) == N_FEATURES) & datasets.all_finite(inputs)
        )
        feature_cols = (
            inputs[i].alias(f"{datasets.FEATURE_PREFIX}{i}") for i in range(N_FEATURES)
        )
        rows = records.select(*sort_keys, col("label").alias("target"), *feature_cols)
    examples = records.select(xxhash64(*sort_keys).alias("row_key"), "label", inputs)
    return TrainingDataset(source, examples, rows, sort_keys)


def train_from_dataset_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train one model on all uploaded text files and another on all files with nine features.

    A mode whose rows cannot be split is logged as a failed run and excluded from the result.
    """
    store = TrackingStore(Outputs(spark, output))
    parsed = datasets.parse_files(
        ensure_min_partitions(read_table(spark, data_dir, "dataset_files"))
    )
    all_modes = [TEXT_MODE, FEATURE_MODE, UNUSABLE, MALFORMED]
    records = store_records(datasets.file_records(parsed, all_modes), store.folder)
    source = storage.join(data_dir, "dataset_files.parquet")
    stop_words = read_stop_words(spark, data_dir)
    classifiers_by_mode = {
        TEXT_MODE: classifiers.text_classifier(stop_words, max_training_rows),
        FEATURE_MODE: classifiers.feature_classifier(max_training_rows),
    }
    summaries = []
    for mode, classifier in classifiers_by_mode.items():
        dataset = _build_uploaded_dataset(records, mode, source)
        try:
            run = train_and_record(store, classifier, dataset, experiment)
        except sampling.CannotSplit as error:
            log.error("The %s run failed: %s", mode, error)
            continue
        summaries.append(_summarize_run(mode, run))
    return create_local_dataframe(spark, summaries, _RUN_SUMMARY_SCHEMA)


def _summarize_run(mode: str, run: FinishedRun) -> tuple:
    split_sizes = (run.scores.training_samples, run.scores.test_samples)
    return mode, run.forest.n_trees, *split_sizes, N_CLASSES, run.scores.accuracy


def _select_with_row_key(
    df: DataFrame, identity: Column | None, *columns: Column
) -> DataFrame:
    """Select the given columns plus a ``row_key`` that is independent of row order (``_place``).

    The key hashes a record's identity (its content hash by default) and its row number among
    records with the same identity. Unselected columns are shuffled only as a hash and are not
    materialized.
    """
    content_hash = xxhash64(
        to_json(array(*map(column_named, df.drop("_place").columns)))
    )
    identity = content_hash if identity is None else identity
    hashes = identity.alias("_identity"), content_hash.alias("_content")
    projected = pin_scan_partitions(df.select(*hashes, "_place", *columns))
    numbered = scan_groups(
        projected, ["_identity"], ["_content", "_place"], _number=row_number()
    )
    row_key = xxhash64("_identity", "_number").alias("row_key")
    return storage.materialized(numbered.select(row_key, *df.select(*columns).columns))


def _train_on_records(
    store: TrackingStore,
    source: str,
    records: DataFrame,
    stop_words: Sequence[str],
    experiment: str | None,
    max_training_rows: int,
    identity: Column | None = None,
) -> tuple:
    """Train on CSV records, inferring the mode from their columns, and return a run summary.

    The records are read several times, so they should come directly from files or a checkpoint.
    """
    label, inputs, is_usable = datasets.training_columns(records)
    usable = records.filter(is_usable).withColumn(
        "_place", monotonically_increasing_id()
    )
    examples = _select_with_row_key(usable, identity, label, inputs)
    if "text" in examples.columns:
        mode = TEXT_MODE
        classifier = classifiers.text_classifier(stop_words, max_training_rows)
    else:
        mode = FEATURE_MODE
        classifier = classifiers.feature_classifier(max_training_rows)
    dataset = TrainingDataset(source, examples, usable, ("_place",))
    run = train_and_record(store, classifier, dataset, experiment)
    store.artifacts(run.run_id).csv("quarantine", records.filter(~is_usable))
    return _summarize_run(mode, run)


def train_from_csv(
    spark: SparkSession,
    dataset: str,
    output: str | None = None,
    stop_words: list[str] | None = None,
    experiment: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Train on a CSV file or directory, inferring text or feature mode from the header.

    Records without a valid label or with a missing feature go to the run's ``quarantine``. Stop
    words default to Spark's English list. The same records produce the same model regardless of
    row order or how they are split across files.
    """
    store = TrackingStore(Outputs(spark, output))
    with JobLog(store.folder) as job_log, job_log.transfer(DOWNLOAD, str(dataset)):
        rows = storage.materialized(read_csv(spark, dataset))
    if stop_words is None:
        stop_words = StopWordsRemover.loadDefaultStopWords("english")
    summary = _train_on_records(
        store, str(dataset), rows, stop_words, experiment, max_training_rows
    )
    return create_local_dataframe(spark, [summary], _RUN_SUMMARY_SCHEMA)


def train_on_published_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str | None = None,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Publish the corpus and its numeric version as CSV, then train a model on each.

    Both runs use the articles whose nine features are all finite and share the same holdout set,
    so their accuracies show how much the text improves on the numeric features.
    """
    store = TrackingStore(Outputs(spark, output))
    published = store.folder.folder("datasets")
    stop_words = read_stop_words(spark, data_dir)
    publish_datasets(spark, data_dir, published.location)

    def train(source: str) -> tuple:
        records = read_csv(spark, source)
        # Both datasets have the label first and the features last; together these identify an article.
        label, *_ = records.columns
        features = array(
            *(parse_double(col(name)) for name in records.columns[-N_FEATURES:])
        )
        rows = records.filter(datasets.all_finite(features))
        identity = xxhash64(label, features)
        return _train_on_records(
            store, source, rows, stop_words, experiment, max_training_rows, identity
        )

    summaries = [train(published.path(name)) for name in ("corpus", "numeric")]
    return create_local_dataframe(spark, summaries, _RUN_SUMMARY_SCHEMA)


def cross_validate_text_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    n_folds: int = 3,
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Compute out-of-fold predictions of the text model for every labelled article.

    Both the classifier and its vocabulary are fitted without the held-out fold. Writes
    ``predictions`` and reports per-fold and mean accuracy.
    """
    outputs = Outputs(spark, output)
    classifier = classifiers.text_classifier(
        read_stop_words(spark, data_dir), max_training_rows
    )
    examples = classifiers.article_examples(read_table(spark, data_dir, "articles"))
    examples_with_fold = ensure_min_partitions(
        sampling.with_fold(examples, "row_key", "label", n_folds)
    )

    def predict_fold(fold: int) -> DataFrame:
        model = classifier.fit(examples_with_fold.filter(col("fold") != fold))
        return model.transform(examples_with_fold.filter(col("fold") == fold)).select(
            col("row_key").alias("article_id"),
            "fold",
            col("label").alias("true_label"),
            "predicted_label",
        )

    fold_predictions = run_concurrently(
        spark, *(partial(predict_fold, fold) for fold in range(1, n_folds + 1))
    )
    predictions = outputs.table(
        "predictions", reduce(DataFrame.unionByName, fold_predictions)
    )
    accuracies = predictions.groupBy("fold").agg(
        avg(evaluation.is_correct().cast("int")).alias("accuracy")
    )
    mean_accuracy = avg("accuracy").over(Window.partitionBy())
    outputs.report(
        "fold_accuracy", accuracies.withColumn("mean_accuracy", mean_accuracy)
    )
    return predictions


def tune_feature_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    experiment: str = "tuning",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> DataFrame:
    """Grid search tree count and depth on one split, log trials as runs and save the best model.

    Only the largest forest is fitted, since pruning it reproduces the smaller ones exactly.
    """
    store = TrackingStore(Outputs(spark, output))
    dataset = _build_numeric_dataset(
        read_table(spark, data_dir, "feature_rows"), data_dir
    )
    examples = ensure_min_partitions(
        sampling.with_split(dataset.examples, "row_key", "label")
    )
    train, test = (
        examples.filter(col("split") == split) for split in ("train", "test")
    )
    base_params = replace(
        classifiers.FEATURE_FOREST, max_training_rows=max_training_rows
    )
    trials = [
        replace(base_params, n_trees=n_trees, max_depth=depth)
        for n_trees, depth in product(TREE_COUNT_GRID, MAX_DEPTH_GRID)
    ]
    largest_forest = ForestClassifier(trials[-1]).fit(train)
    n_train = train.count()

    def score(forest: ForestModel) -> HoldoutScores:
        is_correct = col("label") == col("predicted_label")
        n_test, n_correct = (
            forest.transform(test).agg(count("*"), count_if(is_correct)).first()
        )
        return HoldoutScores(n_train, n_test, n_correct)

    forests = [
        largest_forest.pruned(trial.n_trees, trial.max_depth) for trial in trials
    ]
    results = run_concurrently(spark, *(partial(score, forest) for forest in forests))
    # Trials are ordered from smallest to largest, so accuracy ties go to the cheapest model.
    best_idx = max(range(len(trials)), key=lambda i: results[i].n_correct)

    first_run_id = new_id()
    records = {}
    summaries = []
    for i, (trial, scores) in enumerate(zip(trials, results, strict=True)):
        records[first_run_id + i] = build_run_record(
            dataset, trial, scores, max_depth=trial.max_depth
        )
        summaries.append(
            (
                trial.n_trees,
                trial.max_depth,
                *astuple(scores),
                scores.accuracy,
                i == best_idx,
            )
        )
    run_concurrently(
        spark,
        lambda: save_model(
            PipelineModel([forests[best_idx]]), store.artifacts(first_run_id + best_idx)
        ),
        lambda: store.ledger.log(experiment, records),
    )
    return create_local_dataframe(spark, summaries, _TRIAL_SUMMARY_SCHEMA)
