"""Operators on metric events: individual updates to three counters, a histogram and a gauge."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    inline,
    lit,
    struct,
    to_json,
    transform,
    unix_seconds,
    when,
)

from corpuslab.functions import times
from corpuslab.functions.numbers import finite_or_null, is_finite
from corpuslab.operators.ordered import running_sum, scan_groups
from corpuslab.sources.storage import materialized

# Metric family names.
PREDICTIONS = "model_predictions_total"
STORAGE_OPERATIONS = "s3_operations_total"
INVOCATIONS = "lambda_invocations_total"
TRAINING_SECONDS = "model_training_seconds"
ACCURACY = "model_accuracy"

COUNTERS = (PREDICTIONS, STORAGE_OPERATIONS, INVOCATIONS)
COUNTER_LABELS = ("metric", "subject", "status")
SUCCESS, ERROR = "success", "error"
RETENTION_HOURS = 200

# Histogram bucket upper bounds, in seconds. A final +Inf bucket counts all observations.
BUCKET_BOUNDS = (
    0.005,
    0.01,
    0.025,
    0.05,
    0.075,
    0.1,
    0.25,
    0.5,
    0.75,
    1.0,
    2.5,
    5.0,
    7.5,
    10.0,
)


class LogFormat(NamedTuple):
    """The log event name and field-to-column mapping for a metric update."""

    event: str
    fields: dict[str, str]


# Log format for each metric family.
LOG_FORMATS = {
    PREDICTIONS: LogFormat(
        "Model prediction recorded", {"model_name": "subject", "status": "status"}
    ),
    STORAGE_OPERATIONS: LogFormat(
        "S3 operation recorded", {"operation": "subject", "status": "status"}
    ),
    INVOCATIONS: LogFormat(
        "Lambda invocation recorded", {"function_name": "subject", "status": "status"}
    ),
    TRAINING_SECONDS: LogFormat(
        "Training time recorded", {"model_type": "subject", "time_seconds": "reading"}
    ),
    ACCURACY: LogFormat(
        "Model accuracy recorded",
        {"model_name": "subject", "version": "version", "accuracy": "reading"},
    ),
}


def select_counter_events(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the ID, time, labels and ``extra_columns`` of counter events, keeping duplicates."""
    counter_events = events.filter(col("metric").isin(*COUNTERS))
    return counter_events.select(
        "event_id", "event_time", *COUNTER_LABELS, *extra_columns
    )


def deduplicate_counter_events(events: DataFrame) -> DataFrame:
    """Return counter events with duplicates removed."""
    return select_counter_events(events).distinct()


def filter_finite_readings(events: DataFrame, metric: str) -> DataFrame:
    """Return the events for ``metric`` that have a finite reading, keeping duplicates."""
    return events.filter((col("metric") == metric) & is_finite(col("reading")))


def histogram(events: DataFrame, *extra_keys: Column) -> DataFrame:
    """Build a cumulative histogram of training seconds per ``subject`` in one aggregation."""
    counts = {str(bound): count_if(col("reading") <= bound) for bound in BUCKET_BOUNDS}
    buckets = [
        struct(lit(bound).alias("upper_bound"), count.alias("bucket_count"))
        for bound, count in {**counts, "+Inf": F.count("*")}.items()
    ]
    return (
        filter_finite_readings(events, TRAINING_SECONDS)
        .select("event_id", "event_time", "subject", "reading")
        .distinct()
        .groupBy("subject", *extra_keys)
        .agg(
            array(*buckets).alias("buckets"),
            F.count("*").alias("n_readings"),
            F.sum("reading").alias("sum_seconds"),
        )
    )


def latest_accuracies(events: DataFrame) -> DataFrame:
    """Return the latest accuracy gauge value per model and version. Also supports streaming."""
    latest_reading = F.max(struct("event_time", "event_id", "reading"))
    return (
        filter_finite_readings(events, ACCURACY)
        .groupBy(col("subject").alias("model_name"), "version")
        .agg(latest_reading.alias("newest"))
        .select(
            "model_name",
            "version",
            col("newest.reading").alias("accuracy"),
            "newest.event_time",
            "newest.event_id",
        )
    )


def current_samples(events: DataFrame) -> DataFrame:
    """Return one row per sample that a scrape of all five metric families would report now."""

    def build_sample(name: Column | str, label: Column | None, value: Column) -> Column:
        return struct(
            lit(name).alias("sample_name"),
            "subject",
            lit(label).cast("string").alias("label"),
            value.cast("double").alias("sample_value"),
        )

    counter = build_sample(col("metric"), col("status"), col("count"))
    gauge = build_sample(ACCURACY, col("version"), col("accuracy"))
    buckets = transform(
        "buckets",
        lambda b: build_sample(
            f"{TRAINING_SECONDS}_bucket", b.upper_bound, b.bucket_count
        ),
    )
    totals = array(
        build_sample(f"{TRAINING_SECONDS}_count", None, col("n_readings")),
        build_sample(f"{TRAINING_SECONDS}_sum", None, col("sum_seconds")),
    )
    counts = deduplicate_counter_events(events).groupBy(*COUNTER_LABELS).count()
    gauges = latest_accuracies(events).withColumnRenamed("model_name", "subject")
    return (
        counts.select(inline(array(counter)))
        .unionByName(gauges.select(inline(array(gauge))))
        .unionByName(histogram(events).select(inline(concat(buckets, totals))))
    )


def is_expired_on_arrival() -> Column:
    """Check whether an event arrived after its retention period had elapsed."""
    delay = times.micros_between(col("event_time"), col("received_at"))
    return delay > RETENTION_HOURS * times.SECONDS_PER_HOUR * times.MICROS_PER_SECOND


def count_per_window(counter_events: DataFrame, window_seconds: int) -> DataFrame:
    """Count counter events per series and tumbling event-time window."""
    window_start = times.window_start(col("event_time"), window_seconds).alias(
        "window_start"
    )
    return counter_events.groupBy(window_start, *COUNTER_LABELS).agg(
        F.count("*").alias("n_events")
    )


def running_totals(events: DataFrame, window_seconds: int) -> DataFrame:
    """Compute each series' running total at the end of every window in which it has events."""
    totals = scan_groups(
        materialized(
            count_per_window(deduplicate_counter_events(events), window_seconds)
        ),
        COUNTER_LABELS,
        ["window_start"],
        running_total=running_sum(col("n_events")),
    )
    window_end = times.add_seconds(col("window_start"), window_seconds).alias(
        "window_end"
    )
    return totals.select(*COUNTER_LABELS, window_end, "n_events", "running_total")


def hourly_error_rates(events: DataFrame) -> DataFrame:
    """Compute hourly and trailing 24-hour error rates per metric and subject."""
    hourly_counts = (
        deduplicate_counter_events(events.filter(col("status").isin(SUCCESS, ERROR)))
        .groupBy(
            "metric", "subject", times.utc_hour(col("event_time")).alias("hour_start")
        )
        .agg(
            F.count("*").alias("n_events"),
            count_if(col("status") == ERROR).alias("n_errors"),
        )
    )
    # No skew risk: each window partition has only one row per hour.
    window_24h = (
        Window.partitionBy("metric", "subject")
        .orderBy(unix_seconds("hour_start"))
        .rangeBetween(-23 * times.SECONDS_PER_HOUR, 0)
    )
    return hourly_counts.withColumns(
        {
            "error_rate": col("n_errors") / col("n_events"),
            "error_rate_24h": F.sum("n_errors").over(window_24h)
            / F.sum("n_events").over(window_24h),
        }
    )


def format_log_lines(events: DataFrame, logger_name: str) -> DataFrame:
    """Deduplicate events from known metric families and format each as a JSON log line."""
    event = line = lit(None)
    for metric, log_format in LOG_FORMATS.items():
        record = struct(
            *(col(column).alias(field) for field, column in log_format.fields.items()),
            lit(log_format.event).alias("event"),
            lit("info").alias("level"),
            lit(logger_name).alias("logger"),
            col("iso_time").alias("timestamp"),
        )
        is_metric = col("metric") == metric
        event = when(is_metric, log_format.event).otherwise(event)
        line = when(
            is_metric, to_json(record, {"ignoreNullFields": "false"})
        ).otherwise(line)
    return (
        events.filter(col("metric").isin(*LOG_FORMATS))
        .select("event_id", "event_time", *COUNTER_LABELS, "version", "reading")
        .distinct()
        .withColumns(
            {
                "iso_time": times.format_iso_time(col("event_time")),
                "reading": finite_or_null(col("reading")),
            }
        )
        .select("event_id", event.alias("event"), "iso_time", line.alias("line"))
    )
