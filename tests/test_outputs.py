"""Tests for the datasets and reports that jobs write to their output location."""

import json
import math
from datetime import datetime
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from corpuslab.plans import corpus, datasets, logs, metrics, runs, terms
from corpuslab.sources import storage
from corpuslab.sources.outputs import Outputs
from tests.support import (
    add_table_files,
    assert_same_rows,
    read_csv_rows,
    read_json_rows,
    collect_rows,
    run_equivalent_sql,
    read_table_rows,
)

LINE_FORMATS = {
    "model_predictions_total": ("Model prediction recorded", "model_name", "status"),
    "s3_operations_total": ("S3 operation recorded", "operation", "status"),
    "lambda_invocations_total": (
        "Lambda invocation recorded",
        "function_name",
        "status",
    ),
    "model_training_seconds": ("Training time recorded", "model_type", "time_seconds"),
    "model_accuracy": ("Model accuracy recorded", "model_name", "version", "accuracy"),
}


def test_rerun_overwrites_corpus_and_preserves_other_files(
    spark, small_dir, odd_dir, tmp_path
):
    (tmp_path / "notes.txt").write_text("mine")
    for data_dir in (small_dir, odd_dir):
        n_rows = corpus.prepare_corpus(spark, data_dir, str(tmp_path)).count()
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert (
        len(read_csv_rows(tmp_path / "corpus"))
        == len(read_csv_rows(tmp_path / "numeric"))
        == n_rows
    )
    n_quarantined = pq.read_table(tmp_path / "quarantine").num_rows
    assert n_rows + n_quarantined == len(read_table_rows(odd_dir, "articles"))
    reports = {
        folder.name: read_json_rows(folder)
        for folder in (tmp_path / "reports").iterdir()
    }
    assert reports.pop("shape")[0]["shape"] == f"{n_rows}x14"
    assert {name: len(rows) for name, rows in reports.items()} == {
        "class_counts": 4,
        "class_examples": 4,
        "feature_profile": 9,
    }


def test_published_metadata_matches_written_datasets(spark, odd_dir, tmp_path):
    published_df = corpus.publish_datasets(spark, odd_dir, str(tmp_path))
    metadata = {row["dataset"]: row for row in collect_rows(published_df)}
    lengths = run_equivalent_sql(odd_dir, "prepare_corpus")["text_length"].to_pylist()
    for name, query in {"corpus": "prepare_corpus", "numeric": "feature_table"}.items():
        assert len(read_csv_rows(tmp_path / name)) == len(lengths)
        assert metadata.pop(name) == {
            "dataset": name,
            "n_rows": len(lengths),
            "column_names": run_equivalent_sql(odd_dir, query).column_names[1:],
            "total_text_length": sum(filter(None, lengths)),
            "size_bytes": sum(
                file.stat().st_size for file in (tmp_path / name).glob("part-*")
            ),
        }
    assert not metadata


def test_nothing_is_published_if_preparation_fails(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        corpus.publish_datasets(spark, str(tmp_path), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_preview_is_written_in_order(spark, small_dir, tmp_path):
    corpus.dataset_preview(spark, small_dir, str(tmp_path))
    assert [int(row["row_no"]) for row in read_csv_rows(tmp_path / "sample")] == list(
        range(1, 101)
    )


def test_rejected_records_and_malformed_files_are_reported_with_reason(
    spark, odd_dir, tmp_path
):
    n_valid = datasets.load_text_dataset(spark, odd_dir, str(tmp_path)).count()
    shapes = run_equivalent_sql(odd_dir, "dataset_shapes").to_pylist()
    reported_ids = [
        row["file_id"]
        for row in read_json_rows(tmp_path / "reports" / "malformed_files")
    ]
    assert sorted(reported_ids) == sorted(
        s["file_id"] for s in shapes if s["mode"] == "malformed"
    )
    rejected = pq.read_table(tmp_path / "records" / "set=rejected").to_pylist()
    reasons = {row["record"]: row["reason"] for row in rejected if row["record"]}
    assert (reasons["a,1,extra"], reasons["c,sport"]) == (
        "too_many_fields",
        "bad_label",
    )
    assert n_valid + len(reasons) == sum(
        s["n_rows"] for s in shapes if s["mode"] == "text"
    )


def test_log_ingestion_is_complete_and_idempotent(spark, odd_dir, tmp_path):
    for _ in range(2):
        n_records = logs.ingest_log_lines(spark, odd_dir, str(tmp_path)).count()
    lines_by_id = {
        row["line_id"]: row["line"] for row in read_table_rows(odd_dir, "log_lines")
    }
    rejected = pq.read_table(tmp_path / "log" / "set=rejected").to_pylist()
    assert n_records + len(rejected) == len(lines_by_id)
    assert all(row["line"] == lines_by_id[row["line_id"]] for row in rejected)
    assert {row["reason"] for row in rejected} == {
        "invalid_json",
        "no_event",
        "bad_timestamp",
    }


def test_overlapping_log_batches_merge_without_duplicates(spark, odd_dir, tmp_path):
    lines = pq.read_table(f"{odd_dir}/log_lines.parquet")
    third = lines.num_rows // 3
    for name, batch in {
        "a": lines[: 2 * third],
        "none": lines[:0],
        "b": lines[third:],
    }.items():
        stored_df = logs.ingest_log_lines(
            spark, add_table_files(tmp_path / name, log_lines=batch), str(tmp_path)
        )
    assert_same_rows(stored_df, run_equivalent_sql(odd_dir, "ingest_log_lines"))


def test_emitted_log_lines_round_trip_to_source_events(spark, odd_dir, tmp_path):
    rows = metrics.emit_log_lines(spark, odd_dir, str(tmp_path)).collect()
    known_events = [
        e
        for e in read_table_rows(odd_dir, "metric_events")
        if e["metric"] in LINE_FORMATS
    ]
    events_by_id = {event["event_id"]: event for event in known_events}
    assert len(rows) == len(events_by_id) == len(read_json_rows(tmp_path / "lines"))
    for row in rows:
        event = events_by_id[row.event_id]
        name, subject_key, *extra_keys = LINE_FORMATS[event["metric"]]
        value = event["reading"] if math.isfinite(event["reading"] or 0) else None
        fields = {subject_key: event["subject"]} | {
            key: event.get(key, value) for key in extra_keys
        }
        metadata = {
            "event": name,
            "level": "info",
            "logger": "corpuslab",
            "timestamp": row.iso_time,
        }
        assert (row.event, json.loads(row.line)) == (name, fields | metadata)
        assert datetime.fromisoformat(row.iso_time) == event["event_time"]


def test_retention_writes_exactly_the_retained_samples(spark, odd_dir, tmp_path):
    report = metrics.metric_retention(spark, odd_dir, str(tmp_path)).collect()
    retained = pq.read_table(tmp_path / "retained")
    assert retained.num_rows == sum(row.n_kept for row in report) > 0
    (tmp_path / "metric_samples.parquet").symlink_to(tmp_path / "retained")
    rerun_report = metrics.metric_retention(spark, str(tmp_path)).collect()
    assert not any(row.n_dropped for row in rerun_report)


def test_model_info_documents(spark, odd_dir, tmp_path):
    rows = runs.model_info_documents(spark, odd_dir, str(tmp_path)).collect()
    flags = {"True": True, "False": False}
    assert sorted(row[:5] for row in rows) == sorted(
        (
            r["run_id"],
            r["model_type"],
            flags.get(r["use_text_features"]),
            r["accuracy"],
            4,
        )
        for r in run_equivalent_sql(odd_dir, "run_table").to_pylist()
        if r["accuracy"] is not None
    )
    documents = read_json_rows(tmp_path / "model_info")
    assert len({document["model_path"] for document in documents}) == len(rows)
    category_names = ["World", "Sports", "Business", "Sci/Tech"]
    assert documents[0]["categories"] == dict(zip("0123", category_names, strict=True))
    assert all(row.categories == category_names for row in rows)


def test_outputs_default_to_checkpoint_dir(spark):
    first = Outputs(spark).location
    second = Outputs(spark).location
    assert first != second and first.startswith(storage.get_checkpoint_dir(spark))
    with pytest.raises(ValueError, match="empty"):
        Outputs(spark, " ")


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_checkpoint_dir_is_optional_in_local_mode():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        [storage.get_checkpoint_dir(session)]
        == [storage.get_checkpoint_dir(session)]
        == checkpoint_dirs
    )
