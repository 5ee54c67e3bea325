"""The log and metric events emitted by a job accurately record its execution."""

import json
from collections import Counter

import pytest

from corpuslab.plans.monitoring import train_score_monitor
from tests.support import read_json_rows, read_table_rows

STARTED_EVENT = ("Lambda invocation started", {"function_name", "event_size"})
CALLED_EVENT = ("Function called", {"function", "args_count", "kwargs_keys"})
FAILED_EVENT = (
    "Lambda invocation failed",
    {"function_name", "execution_time", "error"},
)
REJECTION_EVENTS = [
    STARTED_EVENT,
    CALLED_EVENT,
    ("Function execution failed", {"function", "execution_time", "error"}),
    ("Function failed", {"function", "error"}),
    FAILED_EVENT,
]
SUCCESS_EVENTS = [
    STARTED_EVENT,
    CALLED_EVENT,
    ("Function executed successfully", {"function", "execution_time"}),
    ("Function completed successfully", {"function"}),
    (
        "Prediction made",
        {"model_name", "version", "features_count", "prediction", "confidence"},
    ),
    ("Lambda invocation completed", {"function_name", "execution_time", "memory_used"}),
]
EVENTS_BY_OUTCOME = {
    "ok": SUCCESS_EVENTS,
    "empty_list": REJECTION_EVENTS,
    "bad_features": REJECTION_EVENTS,
}
COMMON_LOG_FIELDS = {"event", "logger", "level", "timestamp"}


@pytest.fixture(scope="module")
def run(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("monitored")
    return output_dir, sorted(
        train_score_monitor(spark, odd_dir, str(output_dir), "trial").collect()
    )


def test_stored_logs_and_reports_cover_entire_job(run):
    output_dir, rows = run
    log_rows = read_table_rows(output_dir, "log_lines")
    assert len({line["line_id"] for line in log_rows}) == len(log_rows) == len(rows) + 4
    extra_lines = Counter(line["line"] for line in log_rows) - Counter(
        row.line for row in rows
    )
    assert sorted(json.loads(line)["event"] for line in extra_lines.elements()) == [
        "File downloaded from S3",
        "File uploaded to S3",
        "Training completed",
        "Training started",
    ]
    assert {
        entry["experiment"]
        for entry in read_table_rows(output_dir / "ledger", "run_entries")
    } == {"trial"}

    def read_report_column(name, column):
        return [row[column] for row in read_json_rows(output_dir / "reports" / name)]

    event_counts = Counter(row.event for row in rows)
    assert (
        sum(read_report_column("invocation_summary", "n_started"))
        == event_counts[STARTED_EVENT[0]]
    )
    assert (
        sum(read_report_column("invocation_summary", "n_failed"))
        == event_counts[FAILED_EVENT[0]]
    )
    assert (
        sum(read_report_column("prediction_mix", "n_predictions"))
        == event_counts["Prediction made"]
    )
    size_bytes = sum(
        file.stat().st_size for file in (output_dir / "dataset").glob("part-*")
    )
    assert read_report_column("storage_transfers", "total_bytes") == [
        size_bytes,
        size_bytes,
    ]
    assert (
        len({event["metric"] for event in read_table_rows(output_dir, "metric_events")})
        == 5
    )
    assert read_json_rows(output_dir / "reports" / "export_metric_families")
