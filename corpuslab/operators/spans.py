"""Point and span containment queries over overlapping spans, without range joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    explode,
    least,
    length,
    lit,
    sequence,
    struct,
    when,
)

from corpuslab.operators.ordered import max_before, scan_groups
from corpuslab.operators.skew import salted_join


def max_covering_span_value(
    points: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """For each covered point, return the maximum ``value`` of the covering spans in its group.

    Points have a one-based ``position`` within their group. A span covers the half-open interval
    ``[start, stop)``. The result contains the keys, ``position`` and ``value``.

    A range join would produce a row per point and covering span, which is quadratic in a dense
    group. Instead, as in a segment tree, each span is split into aligned blocks of 1, 2, 4, ...
    positions, at most two of each size. Blocks are aggregated to their maximum value, and each
    point looks up one block per size.
    """
    max_span_length = spans.agg(F.max(col("stop") - col("start"))).first()[0] or 1
    level = col("level")

    first_block = _block_index(col("start") - 1) + 1
    end_block = _block_index(col("stop"))
    # Pairs of sibling blocks are covered by their parent at the next level.
    unpaired_blocks = array(
        when(_is_odd(first_block), first_block), when(_is_odd(end_block), end_block - 1)
    )
    blocks = (
        spans.filter(col("start") < col("stop"))
        .withColumn("level", _explode_levels(col("stop") - col("start")))
        .filter(first_block < end_block)
        .select(*keys, level, explode(unpaired_blocks).alias("block"), "value")
        .filter(col("block").isNotNull())
        .groupBy(*keys, "level", "block")
        .agg(F.max("value").alias("value"))
    )
    lookups = points.select(
        *keys,
        "position",
        _explode_levels(least("position", lit(max_span_length))).alias("level"),
    ).withColumn("block", _block_index(col("position")))
    # Hint a sort-merge join: both sides grow with the input, but Spark's size estimates ignore the
    # exploded levels, so it might otherwise broadcast one.
    return (
        salted_join(
            lookups,
            blocks,
            [*keys, "level", "block"],
            ["position"],
            "inner",
            hint="merge",
        )
        .groupBy(*keys, "position")
        .agg(F.max("value").alias("value"))
    )


def innermost_enclosing_span_value(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each enclosed span, return the ``value`` of its latest-starting enclosing span.

    The result is keyed by ``keys`` and ``start``. All starts and stops in a group must be distinct
    one-based positions. Spans may overlap arbitrarily, and one with a null value encloses nothing.

    Any two starts fall in opposite halves of exactly one aligned block of 2, 4, 8, ... positions.
    Within each block, spans are sorted by descending stop, so a running maximum over the spans in
    the first half resolves every span in the second half.
    """
    start = col("start")
    stop = col("stop")
    level = col("level")
    max_span_length = spans.agg(F.max(stop - start)).first()[0] or 1
    half_index = _block_index(start)
    midpoint = call_function("shiftleft", half_index.bitwiseOR(1), level)
    # Only a span that crosses the midpoint can enclose one that starts in the second half.
    is_candidate = when(
        _is_odd(half_index), start - midpoint < max_span_length
    ).otherwise(stop > midpoint)
    candidates_df = (
        spans.withColumn("level", _explode_levels(stop))
        .filter(is_candidate)
        .select(*keys, "start", "stop", "value", midpoint.alias("middle"))
    )
    is_first_half = start < col("middle")
    enclosing_span = when(
        is_first_half & col("value").isNotNull(), struct("start", "value")
    )
    return (
        scan_groups(
            candidates_df, [*keys, "middle"], [-stop], around=max_before(enclosing_span)
        )
        .filter(~is_first_half & col("around").isNotNull())
        .groupBy(*keys, "start")
        .agg(F.max("around")["value"].alias("value"))
    )


def _explode_levels(size: Column) -> Column:
    """Generate one row for each level whose block size is at most ``size``."""
    return explode(sequence(lit(0), length(F.bin(size)) - 1))


def _block_index(position: Column) -> Column:
    return call_function("shiftright", position, col("level"))


def _is_odd(number: Column) -> Column:
    return number.bitwiseAND(1) == 1
