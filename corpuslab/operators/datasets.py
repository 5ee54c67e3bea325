"""Extract training rows from datasets, inferring text or feature mode from their columns.

A dataset with a ``text`` column is trained on that text and labelled by ``category``. Any other is
trained on the columns whose names start with ``feature_`` and labelled by ``target``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_min,
    array_position,
    array_remove,
    array_size,
    col,
    concat,
    count_if,
    exists,
    forall,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from corpuslab.functions.categories import N_CLASSES, is_valid_category
from corpuslab.functions.csv_text import csv_fields, split_csv_records, null_if_missing
from corpuslab.functions.numbers import parse_double, is_finite
from corpuslab.functions.reuse import prevent_inlining
from corpuslab.operators.sampling import holdout_size, check_split_feasibility
from corpuslab.sources.csv_files import column_named

FEATURE_PREFIX = "feature_"
TEXT_MODE = "text"
FEATURE_MODE = "features"
UNUSABLE = "unusable"
MALFORMED = "malformed"


def feature_columns(dataset: DataFrame) -> list[str]:
    """Return a dataset's feature column names in schema order."""
    return [name for name in dataset.columns if name.startswith(FEATURE_PREFIX)]


def all_finite(features: Column) -> Column:
    """Return whether a feature vector has no null, NaN or infinite elements."""
    return forall(features, is_finite)


def with_feature_vector(dataset: DataFrame) -> DataFrame:
    """Add a ``features`` array and a ``usable`` flag marking rows that are valid for training."""
    values = [
        column_named(name).try_cast("double") for name in feature_columns(dataset)
    ]
    return dataset.withColumn(
        "features", array(*values).cast("array<double>")
    ).withColumn(
        "usable", is_valid_category(col("target")) & all_finite(col("features"))
    )


def infer_training_mode(header: Column) -> Column:
    """Infer the training mode from an array of column names."""
    has_features = exists(header, lambda name: name.startswith(FEATURE_PREFIX))
    has_text, has_category, has_target = (
        array_contains(header, name) for name in ("text", "category", "target")
    )
    return (
        when(header.isNull(), MALFORMED)
        .when(has_text & has_category, TEXT_MODE)
        .when(~has_text & has_target & has_features, FEATURE_MODE)
        .otherwise(UNUSABLE)
    )


def parse_label(field: Column) -> Column:
    """Parse a CSV field such as ``2`` or ``2.0`` as a class label; return null if invalid."""
    is_label = field.rlike(rf"\A[0-{N_CLASSES - 1}](?:\.0)?\z")
    return when(is_label, field.try_cast("double").try_cast("int"))


def training_columns(dataset: DataFrame) -> tuple[Column, Column, Column]:
    """Build training columns for a CSV dataset read as strings, inferring the mode from its schema.

    Returns ``label``, either ``text`` or ``features``, and a predicate for valid training rows.
    """
    names = set(dataset.columns)
    if {"text", "category"} <= names:
        label = parse_label(col("category"))
        return label.alias("label"), col("text"), label.isNotNull()
    if "text" not in names and "target" in names and feature_columns(dataset):
        label = parse_label(col("target"))
        features = array(
            *(parse_double(column_named(n)) for n in feature_columns(dataset))
        )
        is_usable = label.isNotNull() & all_finite(features)
        return label.alias("label"), features.alias("features"), is_usable
    raise ValueError(
        "A dataset needs the columns text and category, or target and feature_*"
    )


def parse_files(files: DataFrame) -> DataFrame:
    """Parse each uploaded file into a row of ``file_id``, ``mode``, ``header`` and raw ``records``."""
    lines = col("lines")
    return (
        files.select(
            "file_id", prevent_inlining(split_csv_records(col("body"))).alias("lines")
        )
        .withColumn("header", prevent_inlining(csv_fields(get(lines, 0))))
        .select(
            "file_id",
            infer_training_mode(col("header")).alias("mode"),
            "header",
            when(size(lines) > 0, F.slice(lines, 2, size(lines))).alias("records"),
        )
    )


def file_shapes(parsed_files: DataFrame) -> DataFrame:
    """Return each parsed file's mode, shape and column names."""
    n_rows = array_size("records").cast("bigint")
    n_columns = array_size("header")
    return parsed_files.select(
        "file_id",
        "mode",
        n_rows.alias("n_rows"),
        n_columns.alias("n_columns"),
        concat(n_rows.cast("string"), lit("x"), n_columns.cast("string")).alias(
            "shape"
        ),
        col("header").alias("column_names"),
    )


def file_records(parsed_files: DataFrame, modes: Sequence[str]) -> DataFrame:
    """Explode files in the given modes into records, parsing each against its file's header.

    Text files populate ``raw_text`` and feature files populate ``features``. ``reason`` is null for
    valid records; invalid records retain their raw text in ``record``. A malformed or unusable file
    produces a single row with its mode as the reason.
    """
    header = col("header")
    fields = col("fields")
    mode = col("mode")
    is_readable = mode.isin(TEXT_MODE, FEATURE_MODE)

    def get_index(name: Column | str) -> Column:
        return (array_position(header, name) - 1).cast("int")

    feature_names = array_distinct(
        F.filter(header, lambda n: n.startswith(FEATURE_PREFIX))
    )
    layouts = parsed_files.filter(mode.isin(*modes)).select(
        "file_id",
        "mode",
        size(header).alias("width"),
        get_index(when(mode == TEXT_MODE, "category").otherwise("target")).alias(
            "label_at"
        ),
        get_index("text").alias("text_at"),
        transform(feature_names, get_index).alias("features_at"),
        "records",
    )
    records = (
        layouts.select(
            "*",
            posexplode(
                when(is_readable, col("records")).otherwise(array(lit(None)))
            ).alias("position", "record"),
        )
        .withColumn("fields", prevent_inlining(csv_fields(col("record"))))
        .withColumn("label", parse_label(get(fields, col("label_at"))))
    )
    reason = (
        when(~is_readable, mode)
        .when(size(fields) > col("width"), "too_many_fields")
        .when(col("label").isNull(), "bad_label")
    )
    features = transform("features_at", lambda index: parse_double(get(fields, index)))
    return records.select(
        "file_id",
        "mode",
        when(is_readable, col("position") + 1).alias("record_no"),
        "label",
        null_if_missing(get(fields, col("text_at"))).alias("raw_text"),
        when(mode == FEATURE_MODE, features).alias("features"),
        reason.alias("reason"),
        when(reason.isNotNull(), col("record")).alias("record"),
    )


def file_split_checks(parsed_files: DataFrame) -> DataFrame:
    """Check whether each parsed file's valid records allow a stratified split."""
    # Append an invalid sentinel record so that files with no records still appear in the result.
    padded = parsed_files.withColumn("records", array_append("records", lit("")))
    records = file_records(padded, [TEXT_MODE, FEATURE_MODE, UNUSABLE, MALFORMED])
    is_valid = col("reason").isNull()
    class_counts = [
        count_if(is_valid & (col("label") == code)) for code in range(N_CLASSES)
    ]
    sizes = records.groupBy("file_id").agg(
        count_if(is_valid).alias("n_rows"),
        array_remove(array(*class_counts), lit(0).cast("bigint")).alias("class_sizes"),
    )
    n_rows = col("n_rows")
    n_classes = size("class_sizes")
    min_class_size = zeroifnull(array_min("class_sizes"))
    return sizes.select(
        "file_id",
        n_rows,
        n_classes.alias("n_classes"),
        min_class_size.alias("smallest_class"),
        (n_rows - holdout_size(n_rows)).alias("n_train"),
        holdout_size(n_rows).alias("n_test"),
        check_split_feasibility(n_rows, n_classes, min_class_size).alias("verdict"),
    )
