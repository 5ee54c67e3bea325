"""Reports on raw log lines. Each report parses only the events and fields it needs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    nullifzero,
    struct,
    try_sum,
    when,
)

from corpuslab.functions import times
from corpuslab.functions.categories import category_name
from corpuslab.operators import log_records as logs
from corpuslab.operators import metrics
from corpuslab.operators.ordered import next_value, scan_groups, top_per_group
from corpuslab.operators.profiles import approximate_profile, exact_profile
from corpuslab.operators.skew import salted_join
from corpuslab.sources.storage import materialized

INVOCATION_TIMEOUT_SECONDS = 30
UPLOAD, DOWNLOAD = "upload", "download"
COUNTER_FIELDS = ("model_name", "function_name", "operation")

_TIMED_EVENTS = (logs.FUNCTION_SUCCEEDED, logs.FUNCTION_FAILED)
_INVOCATION_EVENTS = (
    logs.INVOCATION_STARTED,
    logs.INVOCATION_COMPLETED,
    logs.INVOCATION_FAILED,
)


def _is_event(event: str) -> Column:
    return col("event") == event


def _log_day() -> Column:
    return times.utc_day(col("logged_at")).alias("log_day")


def summarize_function_calls(lines: DataFrame) -> DataFrame:
    """Compute call, success and error counts and exact latency statistics per function."""
    records = logs.records(
        lines,
        [logs.FUNCTION_CALLED, *_TIMED_EVENTS],
        ["called_function", "execution_time"],
    )
    count_conditions = {
        "n_calls": _is_event(logs.FUNCTION_CALLED),
        "n_successes": _is_event(logs.FUNCTION_SUCCEEDED),
        "n_errors": _is_event(logs.FUNCTION_FAILED),
    }
    percentiles = {"median_seconds": 0.5, "p95_seconds": 0.95}
    latencies = records.withColumn(
        "value", when(~_is_event(logs.FUNCTION_CALLED), col("execution_time"))
    )
    return exact_profile(
        latencies, ["called_function"], percentiles, count_conditions
    ).select(
        "called_function",
        *count_conditions,
        col("mean_value").alias("mean_seconds"),
        *percentiles,
        col("max_value").alias("max_seconds"),
    )


def daily_latencies(lines: DataFrame) -> DataFrame:
    """Compute approximate execution time percentiles per function and day."""
    records = logs.records(lines, _TIMED_EVENTS, ["called_function", "execution_time"])
    latencies = records.select(
        "called_function", _log_day(), col("execution_time").alias("value")
    )
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return approximate_profile(
        latencies, ["called_function", "log_day"], percentiles
    ).select(
        "called_function",
        "log_day",
        col("n_values").alias("n_times"),
        *percentiles,
        col("max_value").alias("max_seconds"),
    )


def daily_transfers(lines: DataFrame) -> DataFrame:
    """Aggregate uploads and downloads per bucket and day.

    ``total_bytes`` is null if the sum overflows 64 bits.
    """
    records = logs.records(
        lines,
        [logs.FILE_UPLOADED, logs.FILE_DOWNLOADED],
        ["bucket", "object_key", "file_size"],
    )
    operation = when(_is_event(logs.FILE_UPLOADED), UPLOAD).otherwise(DOWNLOAD)
    return records.groupBy("bucket", operation.alias("operation"), _log_day()).agg(
        count("*").alias("n_transfers"),
        count_distinct("object_key").alias("n_objects"),
        try_sum("file_size").alias("total_bytes"),
        F.max("file_size").alias("max_bytes"),
    )


def hourly_invocations(lines: DataFrame) -> DataFrame:
    """Aggregate invocations, failures, duration and memory per scoring function and hour."""
    records = logs.records(
        lines, _INVOCATION_EVENTS, ["function_name", "execution_time", "memory_used"]
    )
    duration = when(~_is_event(logs.INVOCATION_STARTED), col("execution_time"))
    measured_memory = when(
        _is_event(logs.INVOCATION_COMPLETED), nullifzero("memory_used")
    )
    hour = times.utc_hour(col("logged_at")).alias("hour_start")
    return records.groupBy("function_name", hour).agg(
        count_if(_is_event(logs.INVOCATION_STARTED)).alias("n_started"),
        count_if(_is_event(logs.INVOCATION_COMPLETED)).alias("n_completed"),
        count_if(_is_event(logs.INVOCATION_FAILED)).alias("n_failed"),
        avg(duration).alias("mean_seconds"),
        F.max(duration).alias("max_seconds"),
        count_if(duration > INVOCATION_TIMEOUT_SECONDS).alias("n_over_limit"),
        F.max(measured_memory).alias("max_memory"),
    )


def daily_predictions(lines: DataFrame) -> DataFrame:
    """Compute the prediction count, share and mean confidence per model, day and class."""
    records = logs.records(
        lines, [logs.PREDICTION_MADE], ["model_name", "prediction", "confidence"]
    )
    class_stats = (
        records.filter(col("prediction").isNotNull())
        .groupBy("model_name", _log_day(), "prediction")
        .agg(
            count("*").alias("n_predictions"),
            avg("confidence").alias("mean_confidence"),
        )
    )
    # No skew risk: each window partition has only one row per predicted class.
    daily_total = F.sum("n_predictions").over(
        Window.partitionBy("model_name", "log_day")
    )
    return class_stats.select(
        "model_name",
        "log_day",
        "prediction",
        category_name(col("prediction")).alias("category_name"),
        "n_predictions",
        (col("n_predictions") / daily_total).alias("share"),
        "mean_confidence",
    )


def top_errors_per_event(lines: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` most frequent messages logged at level ``error`` for each event."""
    parsed = logs.parse_lines(
        logs.prefilter_by_phrases(lines, ["error"]), ["level", "error"]
    )
    error_stats = (
        logs.filter_valid_records(parsed)
        .filter((col("level") == "error") & col("error").isNotNull())
        .distinct()
        .groupBy("event", "error")
        .agg(
            count("*").alias("n_records"),
            count_distinct("instance_id").alias("n_instances"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    return top_per_group(
        error_stats, ["event"], [desc("n_records"), "error"], k
    ).select(
        "event", "error", "place", "n_records", "n_instances", "first_seen", "last_seen"
    )


def match_training_outcomes(lines: DataFrame) -> DataFrame:
    """Match each training start to its outcome.

    The outcome comes from the next record for the same instance, model and version.
    """
    records = logs.records(
        lines,
        [logs.TRAINING_STARTED, logs.TRAINING_COMPLETED, logs.PREDICTION_FAILED],
        [
            "model_name",
            "version",
            "model_type",
            "dataset_size",
            "training_time",
            "accuracy",
        ],
    )
    with_next_event = scan_groups(
        materialized(records),
        ["instance_id", "model_name", "version"],
        ["logged_at", "line_id"],
        end=next_value(struct("event", "logged_at", "training_time", "accuracy")),
    )
    is_completed = col("end.event") == logs.TRAINING_COMPLETED
    is_failed = col("end.event") == logs.PREDICTION_FAILED
    outcome = (
        when(is_completed, "completed")
        .when(is_failed, "failed")
        .otherwise("unfinished")
    )
    return with_next_event.filter(_is_event(logs.TRAINING_STARTED)).select(
        "line_id",
        "instance_id",
        "model_name",
        "model_type",
        "dataset_size",
        col("logged_at").alias("started_at"),
        outcome.alias("outcome"),
        when(is_completed | is_failed, col("end.logged_at")).alias("ended_at"),
        when(is_completed, col("end.training_time")).alias("training_time"),
        when(is_completed, col("end.accuracy")).alias("accuracy"),
    )


def counters_from_log(records: DataFrame) -> DataFrame:
    """Derive the three counters from deduplicated log records that include ``COUNTER_FIELDS``."""
    model, function, operation = map(col, COUNTER_FIELDS)
    series_by_event = {
        logs.PREDICTION_MADE: (metrics.PREDICTIONS, model, metrics.SUCCESS),
        logs.PREDICTION_FAILED: (metrics.PREDICTIONS, model, metrics.ERROR),
        logs.INVOCATION_COMPLETED: (metrics.INVOCATIONS, function, metrics.SUCCESS),
        logs.INVOCATION_FAILED: (metrics.INVOCATIONS, function, metrics.ERROR),
        logs.FILE_UPLOADED: (metrics.STORAGE_OPERATIONS, UPLOAD, metrics.SUCCESS),
        logs.FILE_DOWNLOADED: (metrics.STORAGE_OPERATIONS, DOWNLOAD, metrics.SUCCESS),
        logs.STORAGE_FAILED: (metrics.STORAGE_OPERATIONS, operation, metrics.ERROR),
    }
    labels = [
        coalesce(
            *(when(_is_event(e), series[i]) for e, series in series_by_event.items())
        ).alias(name)
        for i, name in enumerate(metrics.COUNTER_LABELS)
    ]
    return (
        records.filter(col("event").isin(*series_by_event))
        .groupBy(*labels)
        .agg(count("*").alias("total"), F.max("logged_at").alias("last_logged_at"))
    )


def _invocation_window(timestamp: Column) -> Column:
    return times.window_start(timestamp, INVOCATION_TIMEOUT_SECONDS)


def invocation_windows(lines: DataFrame) -> DataFrame:
    """Return invocation starts plus per-window summaries of end events (null ``line_id``).

    The tumbling windows are as long as the timeout. To match a start, it is enough to check the
    last end in its own window and the first end in the next, so only these two timestamps are
    stored per instance, function and window. A start also updates its window's summary, so each
    streaming micro-batch emits the summaries its starts need. Only summaries are kept in state,
    so duplicate starts are emitted again.
    """
    logged_at = col("logged_at")
    is_start = _is_event(logs.INVOCATION_STARTED)
    window_start = _invocation_window(logged_at)
    is_for_previous = col("is_for_previous")
    previous_window = times.add_seconds(window_start, -INVOCATION_TIMEOUT_SECONDS)
    # Assign each end event to both its own window and the previous one.
    window_flags = array_distinct(array(lit(False), ~is_start))
    summaries = (
        logs.parse_event_records(lines, _INVOCATION_EVENTS, ["function_name"])
        .withColumn("is_for_previous", explode(window_flags))
        .groupBy(
            "instance_id",
            "function_name",
            when(is_for_previous, previous_window)
            .otherwise(window_start)
            .alias("window_start"),
        )
        .agg(
            F.max(when(~is_for_previous & ~is_start, logged_at)).alias("last_end"),
            F.min(when(is_for_previous, logged_at)).alias("first_end_after"),
        )
    )
    starts = logs.parse_event_records(
        lines, [logs.INVOCATION_STARTED], ["function_name"]
    ).select("line_id", "instance_id", "function_name", logged_at.alias("started_at"))
    return summaries.unionByName(starts, allowMissingColumns=True)


def with_answered_flag(starts: DataFrame, windows: DataFrame) -> DataFrame:
    """Add ``answered``, which is true if an end event follows the start within the timeout.

    ``windows`` is the output of ``invocation_windows``.
    """
    started_at = col("started_at")

    def build_join_key(window_start: Column) -> Column:
        # A struct key makes the join null-safe, so null function names match each other.
        return struct(
            "instance_id", "function_name", window_start.alias("window")
        ).alias("place")

    ends = windows.filter(col("line_id").isNull()).select(
        build_join_key(col("window_start")), "last_end", "first_end_after"
    )
    keyed_starts = starts.select("*", build_join_key(_invocation_window(started_at)))
    deadline = times.add_seconds(started_at, INVOCATION_TIMEOUT_SECONDS)
    is_within_timeout = (col("last_end") >= started_at) | (
        col("first_end_after") <= deadline
    )
    return salted_join(keyed_starts, ends, ["place"], ["line_id"], "left").select(
        *starts.columns, coalesce(is_within_timeout, lit(False)).alias("answered")
    )
