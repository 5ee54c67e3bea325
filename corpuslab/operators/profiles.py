"""Descriptive statistics of numeric columns. Null, NaN and infinite values are ignored."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    floor,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from corpuslab.functions.numbers import finite_or_null
from corpuslab.operators.ordered import group_sum, running_sum, scan_groups
from corpuslab.sources.storage import materialized

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


def feature_values(
    rows: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to rows of ``keys``, ``feature`` and ``value``. Non-finite values become null."""
    wide_df = rows.select(*keys, *(col(name).cast("double") for name in features))
    long_df = wide_df.unpivot(list(keys), list(features), "feature", "value")
    return long_df.withColumn("value", finite_or_null(col("value")))


def exact_profile(
    values: DataFrame,
    keys: Sequence[str],
    percentiles: Mapping[str, float] = QUARTILES,
    count_conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute exact summary statistics of ``value`` per group.

    Returns the count, mean, sample standard deviation, min, max and interpolated percentiles.
    ``count_conditions`` adds conditional row counts in the same pass.

    Spark's built-in exact percentile collects a group's distinct values in one task. To avoid
    that, values are counted and ranked in slices, and only those at the target ranks are combined.
    """
    count_conditions = count_conditions or {}
    value = col("value")
    n = col("n")
    n_values = col("n_values")
    value_counts = values.groupBy(*keys, "value").agg(
        count("value").alias("n"),
        *(count_if(c).alias(name) for name, c in count_conditions.items()),
    )
    ranked = scan_groups(
        materialized(value_counts),
        keys,
        ["value"],
        n_through=running_sum(n),
        n_values=group_sum(n),
        total=group_sum(value * n),
    )
    mean = try_divide("total", n_values)
    variance = try_divide(F.sum(n * (value - mean) ** 2), F.sum(n) - 1)
    stddev = when(F.min(value) == F.max(value), 0.0).otherwise(sqrt(variance))
    return ranked.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_conditions),
        F.sum(n).alias("n_values"),
        F.max(mean).alias("mean_value"),
        when(F.sum(n) > 1, stddev).alias("std_value"),
        F.min(value).alias("min_value"),
        *(_percentile(quantile).alias(name) for name, quantile in percentiles.items()),
        F.max(value).alias("max_value"),
    )


def _percentile(quantile: float) -> Column:
    position = quantile * (col("n_values") - 1)
    lower = F.min(when(col("n_through") > floor(position), col("value")))
    upper = F.min(when(col("n_through") > ceil(position), col("value")))
    return lower + (upper - lower) * F.max(position - floor(position))


def approximate_profile(
    values: DataFrame, keys: Sequence[str], percentiles: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute approximate percentiles and the exact count, min and max of ``value`` per group.

    Groups with only null values are omitted.
    """
    quantiles = list(percentiles.values())
    return (
        values.filter(col("value").isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("n_values"),
            F.min("value").alias("min_value"),
            percentile_approx("value", quantiles, SKETCH_ACCURACY).alias("found"),
            F.max("value").alias("max_value"),
        )
        .select(
            *keys,
            "n_values",
            "min_value",
            *(col("found")[i].alias(name) for i, name in enumerate(percentiles)),
            "max_value",
        )
    )
