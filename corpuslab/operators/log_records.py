"""Parse raw process output into typed log records.

A line is a valid record if it is a single strict JSON object with a string ``event`` and an ISO
``timestamp``. Fields that are missing or have the wrong JSON type are parsed as null.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from corpuslab.functions.reuse import prevent_inlining
from corpuslab.functions.strict_json import (
    json_integer,
    json_number,
    json_string,
    with_json_fields,
)
from corpuslab.functions.times import parse_iso_time

# Events logged by the training and scoring processes.
FUNCTION_CALLED = "Function called"
FUNCTION_SUCCEEDED = "Function executed successfully"
FUNCTION_FAILED = "Function execution failed"
FUNCTION_RETURNED = "Function completed successfully"
FUNCTION_RAISED = "Function failed"
TRAINING_STARTED = "Training started"
TRAINING_COMPLETED = "Training completed"
PREDICTION_MADE = "Prediction made"
PREDICTION_FAILED = "Prediction failed"
FILE_UPLOADED = "File uploaded to S3"
FILE_DOWNLOADED = "File downloaded from S3"
STORAGE_FAILED = "S3 operation failed"
INVOCATION_STARTED = "Lambda invocation started"
INVOCATION_COMPLETED = "Lambda invocation completed"
INVOCATION_FAILED = "Lambda invocation failed"

# Parser for each record column other than the event and timestamp.
FIELD_READERS = {
    "level": json_string,
    "logger": json_string,
    "called_function": json_string,
    "function_name": json_string,
    "model_name": json_string,
    "version": json_string,
    "model_type": json_string,
    "operation": json_string,
    "bucket": json_string,
    "object_key": json_string,
    "error": json_string,
    "execution_time": json_number,
    "training_time": json_number,
    "accuracy": json_number,
    "confidence": json_number,
    "prediction": json_integer,
    "features_count": json_integer,
    "dataset_size": json_integer,
    "file_size": json_integer,
    "event_size": json_integer,
    "memory_used": json_integer,
    "args_count": json_integer,
}
# Columns that are renamed because their JSON key is a reserved word in SQL.
_JSON_KEYS = {"called_function": "function", "object_key": "key"}


def parse_lines(
    lines: DataFrame,
    fields: Iterable[str] = tuple(FIELD_READERS),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Parse each line into ``logged_at``, ``event`` and ``fields``, plus the columns in ``also``.

    Invalid lines get a ``reason`` and retain their raw text in ``line``; both are otherwise null.
    """
    keys = {name: _JSON_KEYS.get(name, name) for name in fields}
    json_fields = col("fields")
    reason = (
        when(~col("is_json"), "invalid_json")
        .when(col("event").isNull(), "no_event")
        .when(col("logged_at").isNull(), "bad_timestamp")
    )
    return (
        with_json_fields(lines, "line", ["event", "timestamp", *keys.values()])
        .withColumn("event", prevent_inlining(json_string(json_fields["event"])))
        .withColumn("written_time", json_string(json_fields["timestamp"]))
        .withColumn("logged_at", prevent_inlining(parse_iso_time(col("written_time"))))
        .select(
            "line_id",
            "instance_id",
            "logged_at",
            "event",
            *(
                FIELD_READERS[name](json_fields[key]).alias(name)
                for name, key in keys.items()
            ),
            reason.alias("reason"),
            when(reason.isNotNull(), col("line")).alias("line"),
            *also,
        )
    )


def parse_event_records(
    lines: DataFrame, events: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return valid records for the given events, parsing only the requested fields."""
    parsed = parse_lines(prefilter_by_phrases(lines, events), fields)
    return filter_valid_records(parsed).filter(col("event").isin(*events))


def records(
    lines: DataFrame, events: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Return deduplicated records for ``events``, shuffling only parsed fields, not raw text."""
    return parse_event_records(lines, events, fields).distinct()


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Return the parsed lines that are valid records."""
    return parsed.filter(col("reason").isNull()).drop("reason", "line")


def prefilter_by_phrases(lines: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Before parsing, drop lines that cannot contain a JSON string equal to any of the phrases.

    A phrase of letters, digits and spaces appears either verbatim or with ``\\u`` escapes.
    """
    substrings = ["\\u", *(f'"{phrase}"' for phrase in phrases)]
    return lines.filter(
        reduce(operator.or_, (col("line").contains(s) for s in substrings))
    )
