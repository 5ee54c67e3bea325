"""Jobs that process raw logs from training and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, when

from corpuslab.functions.times import utc_day
from corpuslab.operators import calls, log_records, log_reports
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_table, ensure_min_partitions


def _read_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(read_table(spark, data_dir, "log_lines"))


def ingest_log_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse new log lines, append them to ``log/set=valid`` and return all valid records.

    Invalid lines go to ``log/set=rejected`` with their raw text and a rejection reason. The table
    is partitioned by arrival day, and each batch is deduplicated only against the partitions in
    its own date range.
    """
    outputs = Outputs(spark, output)
    day = col("received_day")
    received_day = utc_day(col("received_at")).alias("received_day")
    parsed = log_records.parse_lines(
        _read_log_lines(spark, data_dir), also=[received_day]
    ).distinct()
    batch = parsed.withColumn(
        "set", when(isnull("reason"), "valid").otherwise("rejected")
    )
    if outputs.has("log"):
        days = read_table(spark, data_dir, "log_lines").select(received_day)
        in_date_range = day.isNull() | day.between(
            *days.agg(F.min(day), F.max(day)).first()
        )
        batch = batch.join(
            outputs.read("log", batch.schema).filter(in_date_range),
            "line_id",
            "left_anti",
        )
    outputs.append("log", batch, ["set", "received_day"])
    records = outputs.read("log", batch.schema).filter(col("set") == "valid")
    return records.drop("reason", "line", "set", "received_day")


def function_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calls, outcomes and exact execution times of each instrumented function."""
    return log_reports.summarize_function_calls(_read_log_lines(spark, data_dir))


def function_latency_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily latency percentiles for each function using sketches."""
    return log_reports.daily_latencies(_read_log_lines(spark, data_dir))


def function_call_tree(
    spark: SparkSession, data_dir: str, min_parent_share: float = calls.MIN_PARENT_SHARE
) -> DataFrame:
    """Build a call tree for profiling, with the parent and self time of each logged call."""
    return calls.build_call_tree(_read_log_lines(spark, data_dir), min_parent_share)


def storage_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate uploads and downloads by bucket and day."""
    return log_reports.daily_transfers(_read_log_lines(spark, data_dir))


def invocation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load, failures, duration and memory usage for each scoring function."""
    return log_reports.hourly_invocations(_read_log_lines(spark, data_dir))


def prediction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's daily predicted class distribution; a shift may indicate input drift."""
    return log_reports.daily_predictions(_read_log_lines(spark, data_dir))


def top_errors(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """List the most frequent error messages for each failure type."""
    return log_reports.top_errors_per_event(_read_log_lines(spark, data_dir), k)


def training_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each logged training session completed, failed or never finished."""
    return log_reports.match_training_outcomes(_read_log_lines(spark, data_dir))
