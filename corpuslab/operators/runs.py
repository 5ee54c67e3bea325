"""Operators on the params, metrics and tags logged by training runs, possibly more than once.

Params are immutable, so the first value is kept. Metrics and tags use the latest value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, max_by, min_by, struct, when

from corpuslab.functions.categories import N_CLASSES, category_map
from corpuslab.functions.numbers import parse_double, descending_sort_key
from corpuslab.operators.skew import salted_join

PARAM, METRIC, TAG = "param", "metric", "tag"
LEDGER_KEYS = ("run_id", "kind", "entry_name")

# Standard params and metrics logged by every training run.
RUN_PARAMS = (
    "model_type",
    "use_text_features",
    "n_estimators",
    "random_state",
    "dataset_source",
    "dataset_shape",
    "dataset_columns",
)
RUN_METRICS = ("accuracy", "training_samples", "test_samples", "n_classes")
REGISTRATION_TAG = "registered_model_name"


def rejection_reason() -> Column:
    """Return the reason an entry is invalid, or null if it is valid."""
    value = col("entry_value")
    return when(value.isNull(), "missing_value").when(
        (col("kind") == METRIC) & parse_double(value).isNull(), "not_a_number"
    )


def _log_order() -> Column:
    return struct("logged_at", "entry_id")


def _is_entry(kind: str, name: str) -> Column:
    return (
        (col("kind") == kind)
        & (col("entry_name") == name)
        & rejection_reason().isNull()
    )


def _current_entry_value(kind: str, name: str, column: str = "entry_value") -> Column:
    """Return an aggregate for ``column`` of a run's current entry with this kind and name."""
    agg_func = min_by if kind == PARAM else max_by
    return agg_func(column, when(_is_entry(kind, name), _log_order()))


def _metric(name: str) -> Column:
    return _current_entry_value(METRIC, name).cast("double").alias(name)


def _filter_by_entry_names(entries: DataFrame, *names: str) -> DataFrame:
    """Restrict the scan to the entry names that a query needs."""
    return entries.filter(col("entry_name").isin(*names))


def build_ledger_rows(entries: DataFrame) -> DataFrame:
    """Return the current value and number of distinct valid entries per run, kind and name."""
    entry = struct("logged_at", "entry_id", "entry_value")
    current_entry = when(col("kind") == PARAM, F.min(entry)).otherwise(F.max(entry))
    metric_value = when(
        col("kind") == METRIC, col("kept.entry_value").try_cast("double")
    )
    return (
        entries.filter(rejection_reason().isNull())
        .select(*LEDGER_KEYS, "logged_at", "entry_id", "entry_value")
        .distinct()
        .groupBy(*LEDGER_KEYS)
        .agg(current_entry.alias("kept"), count("*").alias("n_entries"))
        .select(
            *LEDGER_KEYS,
            "kept.entry_value",
            metric_value.alias("metric_value"),
            "kept.logged_at",
            "n_entries",
        )
    )


def param_conflicts(entries: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the param entries whose value differs from the one in the ledger."""
    is_param = col("kind") == PARAM
    current_params = ledger.filter(is_param).select(
        *LEDGER_KEYS, col("entry_value").alias("kept_value")
    )
    param_entries = entries.filter(is_param).distinct()
    return salted_join(
        param_entries, current_params, LEDGER_KEYS, ["entry_id"], "inner"
    ).filter(col("entry_value") != col("kept_value"))


def pivot_runs(entries: DataFrame) -> DataFrame:
    """Pivot entries to one row per run, with a column for each standard param and metric."""
    return entries.groupBy("run_id").agg(
        min_by("experiment", _log_order()).alias("experiment"),
        F.min("logged_at").alias("started_at"),
        *(_current_entry_value(PARAM, name).alias(name) for name in RUN_PARAMS),
        *(_metric(name) for name in RUN_METRICS),
    )


def logged_accuracies(entries: DataFrame) -> DataFrame:
    """Return the latest ``accuracy`` and its ``experiment`` for each run that logged one."""
    return (
        entries.filter(_is_entry(METRIC, "accuracy"))
        .groupBy("run_id")
        .agg(
            _metric("accuracy"), max_by("experiment", _log_order()).alias("experiment")
        )
    )


def get_run_lineage(entries: DataFrame) -> DataFrame:
    """Return the ``dataset_source`` and ``accuracy`` of each run that logged either."""
    pivoted = pivot_runs(_filter_by_entry_names(entries, "dataset_source", "accuracy"))
    return pivoted.select("run_id", "dataset_source", "accuracy")


def best_per_experiment(entries: DataFrame) -> DataFrame:
    """Return each experiment's most accurate run (lowest run ID on ties) and mean accuracy."""
    sort_key = struct("accuracy", descending_sort_key(col("run_id")))
    return (
        logged_accuracies(entries)
        .groupBy("experiment")
        .agg(
            max_by("run_id", sort_key).alias("best_run_id"),
            F.max("accuracy").alias("best_accuracy"),
            count("*").alias("n_runs"),
            avg("accuracy").alias("mean_accuracy"),
        )
    )


def registration_requests(entries: DataFrame) -> DataFrame:
    """Return runs tagged for registration with their model name, tag time and raw accuracy text."""
    return (
        _filter_by_entry_names(entries, REGISTRATION_TAG, "accuracy")
        .groupBy("run_id")
        .agg(
            _current_entry_value(TAG, REGISTRATION_TAG).alias("model_name"),
            _current_entry_value(TAG, REGISTRATION_TAG, "logged_at").alias(
                "created_at"
            ),
            _current_entry_value(METRIC, "accuracy").alias("accuracy_text"),
        )
        .filter(col("model_name").isNotNull())
    )


def model_info(entries: DataFrame, model_path: Column) -> DataFrame:
    """Build the model info document for each run that has an accuracy.

    ``model_path`` may reference the ``run_id`` column.
    """
    raw_flag = col("use_text_features")
    return (
        pivot_runs(
            _filter_by_entry_names(
                entries, "model_type", "use_text_features", "accuracy"
            )
        )
        .filter(col("accuracy").isNotNull())
        .select(
            "run_id",
            "model_type",
            when(raw_flag.isin("True", "False"), raw_flag == "True").alias(
                "use_text_features"
            ),
            "accuracy",
            lit(N_CLASSES).alias("n_classes"),
            category_map().cast("map<string, string>").alias("categories"),
            model_path.alias("model_path"),
        )
    )
