"""Jobs that process the entries logged by training runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit, sequence, transform

from corpuslab.operators import runs
from corpuslab.session import run_concurrently
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import read_table
from corpuslab.tracking.store import MODEL_FOLDER, TrackingStore


def merge_run_ledger(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge a batch of run entries into the stored ledger and return the ledger.

    Invalid entries go to ``quarantine``. Attempts to change a param are reported as conflicts.
    """
    outputs = Outputs(spark, output)
    entries = read_table(spark, data_dir, "run_entries")
    ledger = TrackingStore(outputs).ledger
    invalid = entries.withColumn("reason", runs.rejection_reason()).dropna(
        subset="reason"
    )
    run_concurrently(
        spark,
        lambda: ledger.merge(entries),
        lambda: outputs.table("quarantine", invalid.distinct()),
    )
    outputs.report("param_conflicts", runs.param_conflicts(entries, ledger.current()))
    return ledger.current()


def run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot params and metrics into one row per run."""
    return runs.pivot_runs(read_table(spark, data_dir, "run_entries"))


def best_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the run with the highest accuracy in each experiment."""
    return runs.best_per_experiment(read_table(spark, data_dir, "run_entries"))


def model_info_documents(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a JSON document to ``model_info`` for each run with an accuracy, and read them back."""
    outputs = Outputs(spark, output)
    model_path = concat_ws("/", lit(outputs.path("runs")), "run_id", lit(MODEL_FOLDER))
    documents = runs.model_info(read_table(spark, data_dir, "run_entries"), model_path)
    labels = sequence(lit(0), col("n_classes") - 1)
    class_names = transform(
        labels, lambda label: col("categories")[label.cast("string")]
    )
    return outputs.json("model_info", documents).withColumn("categories", class_names)
