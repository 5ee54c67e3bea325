"""Jobs that process metric events and scraped counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline

from corpuslab.functions.times import utc_day
from corpuslab.operators import metrics, scrapes
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_table
from corpuslab.tracking.job_log import LOGGER_NAME


def export_metric_families(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the current samples of all five metric families to the ``snapshot`` table."""
    samples = metrics.current_samples(read_table(spark, data_dir, "metric_events"))
    return Outputs(spark, output).table("snapshot", samples)


def training_time_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cumulative histogram of training duration in seconds per model type and day."""
    day = utc_day(col("event_time")).alias("event_day")
    return metrics.histogram(read_table(spark, data_dir, "metric_events"), day).select(
        col("subject").alias("model_type"),
        "event_day",
        inline("buckets"),
        "n_readings",
        "sum_seconds",
    )


def counter_series(spark: SparkSession, data_dir: str, seconds: int = 30) -> DataFrame:
    """Reconstruct cumulative counter values at a fixed scrape interval."""
    return metrics.running_totals(read_table(spark, data_dir, "metric_events"), seconds)


def error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each hourly error rate with the rolling 24-hour rate."""
    return metrics.hourly_error_rates(read_table(spark, data_dir, "metric_events"))


def emit_log_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each metric update as a JSON line to the text files in ``lines``."""
    events = read_table(spark, data_dir, "metric_events")
    lines = metrics.format_log_lines(events, LOGGER_NAME)
    Outputs(spark, output).text("lines", lines.select("line"))
    return lines


def counter_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly increases of scraped counters, handling resets from process restarts."""
    return scrapes.hourly_increases(read_table(spark, data_dir, "metric_samples"))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals in which an instance missed scrapes."""
    return scrapes.find_scrape_gaps(read_table(spark, data_dir, "metric_samples"))


def metric_retention(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    hours: int = metrics.RETENTION_HOURS,
) -> DataFrame:
    """Write samples within the retention window to ``retained`` and summarize each series."""
    samples = read_table(spark, data_dir, "metric_samples")
    is_retained = scrapes.is_retained(samples, hours)
    retained = Outputs(spark, output).table(
        "retained", samples.filter(is_retained).distinct()
    )
    return scrapes.retention_summary(
        retained, samples.filter(~is_retained).drop("total").distinct()
    )
