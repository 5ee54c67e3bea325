"""Skew-tolerant window functions for groups of any size.

A Spark window sorts each group in a single task, which fails when the data is heavily skewed
towards one model, instance or class. ``scan_groups`` range-partitions such a group into slices of
consecutive rows and evaluates the window on each slice. A one-row summary per slice then supplies
the contribution of the preceding and following slices. Results match those of a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    first,
    get,
    greatest,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from corpuslab.operators.skew import sample_by_hash


class WindowScan(NamedTuple):
    """A window function that can be evaluated slice by slice.

    ``over`` is applied both to the rows within a slice and to the ``summary`` values across a
    group's slices. ``merge`` combines the two results; the cross-slice result may be null.
    """

    value: Column
    summary: Column
    over: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _position_of(value: Column) -> Column:
    return when(value.isNotNull(), col("_position"))


def running_sum(value: Column) -> WindowScan:
    """Sum ``value`` over the current and all preceding rows. ``value`` must not be null."""
    return WindowScan(
        value,
        F.sum(value),
        lambda column, window: F.sum(column).over(_preceding_frame(window)),
        lambda in_slice, cross_slice: value
        + zeroifnull(in_slice)
        + zeroifnull(cross_slice),
    )


def row_number() -> WindowScan:
    """Compute the 1-based row number within the group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> WindowScan:
    """Sum ``value`` over the whole group."""
    return WindowScan(
        value,
        F.sum(value),
        lambda column, window: F.sum(column).over(_unbounded_frame(window)),
        lambda in_slice, cross_slice: coalesce(cross_slice, in_slice),
    )


def first_before(value: Column) -> WindowScan:
    """Find the first non-null value among the preceding rows."""
    return WindowScan(
        value,
        min_by(value, _position_of(value)),
        lambda column, window: first(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        lambda in_slice, cross_slice: coalesce(cross_slice, in_slice),
    )


def last_before(value: Column) -> WindowScan:
    """Find the last non-null value among the preceding rows."""
    return WindowScan(
        value,
        max_by(value, _position_of(value)),
        lambda column, window: last(column, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        coalesce,
    )


def max_before(value: Column) -> WindowScan:
    """Find the maximum value among the preceding rows."""
    return WindowScan(
        value,
        F.max(value),
        lambda column, window: F.max(column).over(_preceding_frame(window)),
        greatest,
    )


def next_value(value: Column) -> WindowScan:
    """Get the next row's ``value``, or null on the last row. ``value`` must not be null."""
    return WindowScan(
        value,
        min_by(value, "_position"),
        lambda column, window: lead(column).over(window),
        coalesce,
    )


def scan_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per scan, partitioned by ``keys`` in ascending ``order`` with nulls first.

    Null keys form groups, and ``order`` must be unique within each group. ``rows`` is read up to
    three times but shuffled once; materialize it first if it is expensive to compute.
    """
    keyed = rows.withColumns({"_group": struct(*keys), "_position": struct(*order)})
    boundaries = sample_by_hash(
        keyed, xxhash64("_group", "_position"), "_group", "_position"
    )
    if boundaries.num_rows == 0:
        window = Window.partitionBy(*keys).orderBy(*order)
        return rows.withColumns(
            {
                name: s.merge(s.over(s.value, window), lit(None))
                for name, s in scans.items()
            }
        )

    sliced = _with_slice_index(keyed, boundaries)
    summary_window = Window.partitionBy("_group").orderBy("_slice")
    # At most two rows per boundary, so this is small enough to sort by group and broadcast.
    cross_slice_results = (
        sliced.filter("_is_cut")
        .groupBy("_group", "_slice")
        .agg(*(scan.summary.alias(name) for name, scan in scans.items()))
        .select(
            "_group",
            "_slice",
            struct(
                *(
                    s.over(col(name), summary_window).alias(name)
                    for name, s in scans.items()
                )
            ).alias("_outside"),
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    in_slice = struct(
        *(s.over(s.value, slice_window).alias(name) for name, s in scans.items())
    )
    merged_columns = {
        name: scan.merge(col("_inside")[name], col("_outside")[name])
        for name, scan in scans.items()
    }
    return (
        sliced.withColumn("_inside", in_slice)
        # Rebuild _group after the window so that the keys are not duplicated in its shuffle.
        .withColumn("_group", struct(*keys))
        .join(broadcast(cross_slice_results), ["_group", "_slice"], "left")
        .withColumns(merged_columns)
        .select(*rows.columns, *scans)
    )


def _with_slice_index(keyed: DataFrame, boundaries: pa.Table) -> DataFrame:
    """Assign each row to a slice of its group.

    Adds ``_is_cut``, which is true if the group is split, and ``_slice``, the number of the
    group's boundaries at or before the row.
    """
    boundaries_by_group = (
        keyed.sparkSession.createDataFrame(boundaries)
        .groupBy("_group")
        .agg(sort_array(collect_list("_position")).alias("_cuts"))
    )
    sliced = keyed.join(broadcast(boundaries_by_group), "_group", "left").withColumns(
        {"_is_cut": col("_cuts").isNotNull(), "_slice": lit(0)}
    )
    # Unroll the binary search so that it uses codegen and never copies the boundary array.
    for bit in reversed(range(boundaries.num_rows.bit_length())):
        candidate = col("_slice") + 2**bit
        is_at_or_after = get("_cuts", candidate - 1) <= col("_position")
        sliced = sliced.withColumn(
            "_slice", when(is_at_or_after, candidate).otherwise(col("_slice"))
        )
    return sliced.drop("_cuts")


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str | Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with their rank in ``place``.

    For ``k`` up to 1,000, each task keeps only its local top ``k`` before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", rank).filter(col("place") <= k)


def top_k(rows: DataFrame, order: Sequence[str | Column], k: int) -> DataFrame:
    """Return the top ``k`` rows overall, with their rank in ``place``.

    Only these rows go through the single-partition window.
    """
    top_rows = rows.orderBy(*order).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))
