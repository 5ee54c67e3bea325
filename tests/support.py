"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import csv
import json
import math
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from corpuslab.equivalent_sql import equivalent_sql
from corpuslab.ml.exact_tree import TreeModel
from corpuslab.sources.tables import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_FEATURES = ", ".join(f"feature_{i} double" for i in range(9))
TABLE_SCHEMAS = {
    **SCHEMAS,
    "feature_rows": f"row_id bigint, target int, {_FEATURES}, features_note string",
    "tree_nodes": TreeModel.SCHEMA,
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2025-03-01 00:00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(seconds=seconds)


def arrow_table(table_name: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = [column.split() for column in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema([(column, _TYPES[data_type]) for column, data_type in columns])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=True)) for r in rows], schema
    )


def add_table_files(data_dir: Path, **tables: pa.Table | Iterable[Sequence]) -> str:
    """Append one Parquet file to each named table in ``data_dir`` and return the directory path."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        # Spark ignores hidden files, so a running stream never reads a partially written file.
        temp_file = table_dir / ".incoming"
        pq.write_table(
            rows if isinstance(rows, pa.Table) else arrow_table(name, rows), temp_file
        )
        temp_file.rename(part_file)
    return str(data_dir)


def constant_model(label: int, n_features: int = 9) -> PipelineModel:
    """Build a feature model that always predicts ``label``, so tests can identify it by its output."""
    leaf = arrow_table("tree_nodes", [(1, 0, 1, label, None, None)])
    return PipelineModel([TreeModel(leaf, [f"feature_{i}" for i in range(n_features)])])


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_equivalent_sql(data_dir: str, query_name: str) -> pa.Table:
    """Run the named reference query in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            conn.read_parquet(str(file_pattern)).create_view(table_path.stem)
        return conn.sql(equivalent_sql(query_name)).to_arrow_table()


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return left == right


def _normalize_schema(table: pa.Table) -> pa.Table:
    """Normalize display time zones and nullability, which can differ between engines."""

    def normalize_type(data_type: pa.DataType) -> pa.DataType:
        if pa.types.is_timestamp(data_type) and data_type.tz:
            return _TYPES["timestamp"]
        return (
            pa.list_(data_type.value_type) if pa.types.is_list(data_type) else data_type
        )

    return table.cast(
        pa.schema([(field.name, normalize_type(field.type)) for field in table.schema])
    )


def _sorted_rows(table: pa.Table) -> list[list]:
    rows = map(list, zip(*table.to_pydict().values(), strict=True))
    return sorted(
        rows, key=lambda row: repr([v for v in row if not isinstance(v, float)])
    )


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and small floating-point differences."""
    actual = _normalize_schema(actual_df.toArrow())
    expected = _normalize_schema(expected)
    assert actual.schema == expected.schema, f"{actual.schema} != {expected.schema}"
    for actual_row, expected_row in zip_longest(
        _sorted_rows(actual), _sorted_rows(expected)
    ):
        assert actual_row == expected_row or _is_close(
            actual_row, expected_row
        ), f"{actual_row} != {expected_row}"


def read_json_rows(directory: Path) -> list[dict]:
    lines = (
        line
        for file in directory.glob("part-*")
        for line in file.read_bytes().splitlines()
    )
    return [json.loads(line) for line in lines]


def read_csv_rows(directory: Path) -> list[dict]:
    rows = []
    for file in sorted(directory.glob("part-*")):
        with file.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, strict=True)
    return rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def work_of(spark: SparkSession) -> Iterator[Counter]:
    """Yield ``rows_read`` and ``rows_shuffled`` counts for the block's Spark jobs, populated on exit."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    metrics = Counter()
    sc.addJobTag(job_tag)
    try:
        yield metrics
    finally:
        sc.removeJobTag(job_tag)
    jvm_context = sc._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        sc.statusTracker().getJobInfo,
        jvm_context.statusTracker().getJobIdsForTag(job_tag),
    )
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        stage = jvm_context.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows_read=stage.inputRecords(), rows_shuffled=stage.shuffleWriteRecords()
        )
