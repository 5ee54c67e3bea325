"""Reconstruct nested function calls from logs that have no call or thread IDs.

Counting entries and exits would let one missing line misalign every later call. Instead, each
call's interval is derived from the end time and duration in its own timing record, and its parent
is the innermost enclosing call on the same instance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    rint,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from corpuslab.functions.numbers import descending_sort_key
from corpuslab.functions.times import MICROS_PER_SECOND
from corpuslab.operators import log_records as logs
from corpuslab.operators.ordered import last_before, next_value, row_number, scan_groups
from corpuslab.operators.skew import salted_join
from corpuslab.operators.spans import innermost_enclosing_span_value
from corpuslab.sources.storage import materialized

# A function that encloses less than this fraction of another's calls may just be concurrent with it.
MIN_PARENT_SHARE = 0.05
# Timestamps are truncated to microseconds, so a computed start may precede its entry by this much.
_TOLERANCE_MICROS = 2
# Clamp start times to the year 2 for implausibly long calls. The reported duration is preserved.
_EARLIEST_MICROS = -62_104_060_800 * MICROS_PER_SECOND

# A call logs an entry event, a timing event, and then an exit event with no execution time.
_TIMING_EVENTS = (logs.FUNCTION_SUCCEEDED, logs.FUNCTION_FAILED)
_EXIT_EVENTS = (logs.FUNCTION_RETURNED, logs.FUNCTION_RAISED)
_FAILURE_EVENTS = (logs.FUNCTION_FAILED, logs.FUNCTION_RAISED)
_CALL_KEYS = ("instance_id", "called_function")


def _is_event(*events: str) -> Column:
    return col("event").isin(*events)


def _pair_untimed_calls(records: DataFrame) -> DataFrame:
    """Pair the entry and end records of calls with no valid execution time. Adds ``entered``."""
    is_entry = _is_event(logs.FUNCTION_CALLED)
    is_exit = _is_event(*_EXIT_EVENTS)
    is_timed = col("timed_start").isNotNull()
    logged = col("logged")
    entries = scan_groups(
        records.filter(is_entry | is_timed),
        _CALL_KEYS,
        [coalesce(col("timed_start") + _TOLERANCE_MICROS, logged), "line_id"],
        is_settled=next_value(is_timed),
    ).filter(is_entry)
    ends = scan_groups(
        records.filter(~is_entry),
        _CALL_KEYS,
        [logged, is_exit, "line_id"],
        is_settled=last_before(~is_exit),
    ).filter(~is_timed)
    is_unmatched = _is_event(*_TIMING_EVENTS) | ~col("is_settled").eqNullSafe(True)
    paired = scan_groups(
        materialized(entries.unionByName(ends).filter(is_unmatched).drop("is_settled")),
        _CALL_KEYS,
        [logged, "line_id"],
        previous=last_before(struct(when(is_entry, logged).alias("entered"))),
        next_is_end=next_value(~is_entry),
    )
    is_matched_entry = is_entry & col("next_is_end").eqNullSafe(True)
    is_orphan_exit = is_exit & col("previous.entered").isNull()
    calls = paired.filter(~is_matched_entry & ~is_orphan_exit)
    return calls.select(*records.columns, "previous.*")


def extract_calls(lines: DataFrame) -> DataFrame:
    """Return one row per call, with ``began`` and ``ended`` (epoch microseconds) and ``seconds``.

    A call with a missing entry record is recovered from its timing record. A call without a valid
    execution time starts at its entry record, and a call with no end record of any kind is marked
    ``unfinished``. Orphan exit records are dropped.
    """
    is_entry = _is_event(logs.FUNCTION_CALLED)
    logged = unix_micros("logged_at")
    seconds = col("execution_time")
    micros = least(rint(seconds * MICROS_PER_SECOND), logged - _EARLIEST_MICROS).cast(
        "bigint"
    )
    timed_start = when(
        _is_event(*_TIMING_EVENTS) & (seconds >= 0), logged - greatest(micros, lit(0))
    )
    events = [logs.FUNCTION_CALLED, *_TIMING_EVENTS, *_EXIT_EVENTS]
    records = materialized(
        logs.records(lines, events, ["called_function", "execution_time"]).withColumns(
            {"logged": logged, "timed_start": timed_start}
        )
    )
    is_timed = col("timed_start").isNotNull()
    calls = records.filter(is_timed).unionByName(
        _pair_untimed_calls(records), allowMissingColumns=True
    )
    outcome = (
        when(is_entry, "unfinished")
        .when(_is_event(*_FAILURE_EVENTS), "error")
        .otherwise("success")
    )
    elapsed = (logged - col("entered")) / MICROS_PER_SECOND
    return calls.select(
        col("line_id").alias("call_id"),
        *_CALL_KEYS,
        outcome.alias("outcome"),
        coalesce("timed_start", "entered", logged).alias("began"),
        logged.alias("ended"),
        when(is_timed, seconds).when(~is_entry, elapsed).alias("seconds"),
    )


def _find_parent_calls(calls: DataFrame) -> DataFrame:
    """Map ``call_id`` to ``parent``, the latest-starting finished call that encloses it."""
    is_end = col("closes") == 1
    boundaries = calls.select(
        "*", posexplode(array("began", "ended")).alias("closes", "at")
    )
    # On timestamp ties, the longer call opens first and closes last; the earlier line is the
    # final tiebreaker.
    sort_keys = [
        "at",
        "closes",
        descending_sort_key(when(is_end, col("began")).otherwise(col("ended"))),
        when(is_end, descending_sort_key(col("call_id"))).otherwise(col("call_id")),
    ]
    parent_info = when(
        col("outcome") != "unfinished", struct("call_id", "called_function")
    )
    spans = materialized(
        scan_groups(boundaries, ["instance_id"], sort_keys, position=row_number())
        .groupBy("instance_id", "call_id", parent_info.alias("value"))
        .agg(F.min("position").alias("start"), F.max("position").alias("stop"))
    )
    return (
        spans.select("instance_id", "start", "call_id")
        .join(
            innermost_enclosing_span_value(spans, ["instance_id"]),
            ["instance_id", "start"],
        )
        .select("call_id", col("value").alias("parent"))
    )


def _time_in_children(linked_calls: DataFrame) -> DataFrame:
    """Return each parent's child count and the time during which at least one child was running."""
    children = linked_calls.filter(col("parent").isNotNull()).select(
        col("parent.call_id").alias("parent_id"), "call_id", "began", "ended"
    )
    # Siblings do not enclose each other, so sorting by start time also sorts by end time.
    ordered_children = scan_groups(
        children, ["parent_id"], ["began", "call_id"], reached=last_before(col("ended"))
    )
    micros = F.sum(col("ended") - greatest("began", "reached"))
    return ordered_children.groupBy(col("parent_id").alias("call_id")).agg(
        count("*").alias("n_children"),
        (micros / MICROS_PER_SECOND).alias("children_seconds"),
    )


def build_call_tree(
    lines: DataFrame, min_parent_share: float = MIN_PARENT_SHARE
) -> DataFrame:
    """Return each call with its parent and self time (total time minus time in child calls).

    Concurrent calls can enclose each other by chance. ``is_usual_parent`` helps detect this: it
    is true if the parent's function encloses at least ``min_parent_share`` of the calls to the
    child's function. The flag does not affect any other column.
    """
    calls = materialized(extract_calls(lines))
    edge = struct(
        "called_function", col("parent.called_function").alias("parent_function")
    )
    linked_calls = materialized(
        calls.join(_find_parent_calls(calls), "call_id", "left").withColumn(
            "edge", edge
        )
    )
    n_calls = F.sum("count").over(Window.partitionBy("edge.called_function"))
    is_usual = (col("count") >= min_parent_share * n_calls).alias("is_usual")
    edges = linked_calls.groupBy("edge").count().select("edge", is_usual)
    tree = salted_join(linked_calls, edges, ["edge"], ["call_id"], "inner")
    seconds = col("seconds")
    return tree.join(_time_in_children(linked_calls), "call_id", "left").select(
        "call_id",
        *_CALL_KEYS,
        "outcome",
        timestamp_micros("began").alias("started_at"),
        when(col("outcome") != "unfinished", timestamp_micros("ended")).alias(
            "ended_at"
        ),
        col("parent.call_id").alias("parent_call_id"),
        col("parent.called_function").alias("parent_function"),
        when(col("parent").isNotNull(), col("is_usual")).alias("is_usual_parent"),
        zeroifnull("n_children").alias("n_children"),
        seconds.alias("total_seconds"),
        (seconds - least(seconds, zeroifnull("children_seconds"))).alias("own_seconds"),
    )
