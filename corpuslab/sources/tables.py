"""Input tables, each stored in the data directory as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from corpuslab.session import BYTES_PER_BATCH
from corpuslab.sources import storage

# feature_rows is intentionally omitted: its schema is inferred so that features can be added.
SCHEMAS = {
    "articles": """
        article_id bigint, feed string, published_at timestamp, category int, headline string,
        content string""",
    "stop_words": "word string",
    "documents": "doc_id bigint, text string",
    "dataset_files": """
        file_id bigint, bucket string, object_key string, uploaded_at timestamp, body string""",
    "label_pairs": "run_id bigint, article_id bigint, true_label int, predicted_label int",
    "inference_requests": """
        request_id bigint, requested_at timestamp, function_name string, model_source string,
        model_name string, stage string, body string""",
    "log_lines": "line_id bigint, instance_id bigint, received_at timestamp, line string",
    "metric_events": """
        event_id bigint, instance_id bigint, event_time timestamp, received_at timestamp,
        metric string, subject string, status string, version string, reading double""",
    "metric_samples": """
        instance_id bigint, job string, metric string, subject string, status string,
        scraped_at timestamp, total bigint""",
    "run_entries": """
        entry_id bigint, run_id bigint, experiment string, kind string, entry_name string,
        entry_value string, logged_at timestamp""",
    "model_versions": """
        model_name string, version bigint, run_id bigint, status string, stage string,
        created_at timestamp, updated_at timestamp, description string""",
    "registry_changes": """
        change_id bigint, changed_at timestamp, action string, model_name string, version bigint,
        stage string, run_id bigint, description string""",
}

MAX_STOP_WORDS = 20_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    location = storage.join(data_dir, f"{name}.parquet")
    if name not in SCHEMAS:
        return spark.read.parquet(location)
    return _select_schema_columns(
        spark.read.schema(SCHEMAS[name]).parquet(location), name
    )


def _select_schema_columns(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns, dropping any added by partition discovery."""
    return df.select(*StructType.fromDDL(SCHEMAS[name]).names)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    # The file source requires a directory or a glob. Using a glob also supports single files.
    pattern = storage.join(storage.escape_glob(data_dir), f"{{{name}.parquet}}")
    reader = spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH.of(spark))
    return _select_schema_columns(reader.schema(SCHEMAS[name]).parquet(pattern), name)


def read_stop_words(spark: SparkSession, data_dir: str) -> list[str]:
    """Read the stop word list, a tokenizer parameter that is saved with every text model."""
    rows = read_table(spark, data_dir, "stop_words").take(MAX_STOP_WORDS + 1)
    if len(rows) > MAX_STOP_WORDS:
        raise ValueError(f"A stop word list may hold at most {MAX_STOP_WORDS} words")
    return sorted(row.word for row in rows)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small scan to one partition per core before expensive per-row work.

    Streams and scans that already have enough partitions are returned unchanged, so large inputs
    incur no extra shuffle.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


def pin_scan_partitions(df: DataFrame) -> DataFrame:
    """Keep a scan's partitioning and row order stable across actions, without persisting it.

    Otherwise Spark replans file partitions each time, based on the cores currently available.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.rdd(), jdf.schema()), spark
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small JVM-backed DataFrame from local rows, without launching Python tasks."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
