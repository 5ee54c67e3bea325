"""Tests for reconstructing call trees from synthetic logs."""

import json
import random
from collections import Counter

import pytest

from corpuslab.plans.logs import function_call_tree
from tests.support import add_table_files, at, run_equivalent_sql


def entered(function, time):
    return time, {"event": "Function called", "function": function}


def left(function, time, duration, event="Function executed successfully"):
    return time, {"event": event, "function": function, "execution_time": duration}


def make_call_records(function, start, end):
    return [entered(function, start), left(function, end, end - start)]


def collect_call_tree(spark, data_dir, *instance_logs):
    records = [
        (instance_id, *record)
        for instance_id, log in enumerate(instance_logs)
        for record in log
    ]
    lines = [
        (
            i,
            instance_id,
            at(0),
            json.dumps(fields | {"timestamp": f"{at(time):%Y-%m-%dT%H:%M:%S.%f}Z"}),
        )
        for i, (instance_id, time, fields) in enumerate(records)
    ]
    return function_call_tree(
        spark, add_table_files(data_dir, log_lines=lines * 2)
    ).collect()


def test_reconstructs_random_call_trees_with_missing_entry_events(
    spark, tmp_path, tiny_slices
):
    rng, log, expected = random.Random(2), [], {}

    def simulate_call(name, parent, start):
        now = start + 1
        n_children = rng.randrange(4) if len(name) < 5 else 0
        for child in range(n_children):
            now = simulate_call(f"{name}{child}", name, now) + 1
        log.extend(make_call_records(name, start, now)[rng.random() < 0.2 :])
        expected[name] = (parent, n_children, now - start, n_children + 1)
        return now

    for i, root in enumerate("abcdef"):
        simulate_call(root, None, 1000 * i)
    rows = collect_call_tree(
        spark, tmp_path, log, make_call_records("elsewhere", -1, 9000)
    )
    expected["elsewhere"] = (None, 0, 9001, 9001)
    assert len(rows) == len(expected) > 30
    assert {
        r.called_function: (
            r.parent_function,
            r.n_children,
            r.total_seconds,
            r.own_seconds,
        )
        for r in rows
    } == expected


def test_handles_crashes_failures_and_non_numeric_durations(spark, tmp_path):
    log = [
        *(entered("outer", 0), entered("crashed", 1)),
        *(entered("mistyped", 2), left("mistyped", 5, "slow")),
        left("outer", 10, 10, "Function execution failed"),
        *make_call_records("overlapping", 8, 12),
    ]
    assert {
        row.called_function: (row.outcome, row.parent_function, row.own_seconds)
        for row in collect_call_tree(spark, tmp_path, log)
    } == {
        "outer": ("error", None, 7),
        "crashed": ("unfinished", "outer", None),
        "mistyped": ("success", "outer", 3),
        "overlapping": ("success", None, 4),
    }


def test_completion_event_ends_call_when_timing_event_is_missing(spark, tmp_path):
    def make_completion(time, event="Function completed successfully"):
        return time, {"event": event, "function": "f"}

    log = [
        *(*make_call_records("f", 0, 1), make_completion(1)),
        *(
            entered("f", 10),
            *make_call_records("f", 11, 12),
            make_completion(12),
            make_completion(14),
        ),
        *(entered("f", 20), make_completion(23, "Function failed")),
        *(make_completion(30), entered("f", 40)),
    ]
    rows = sorted(
        collect_call_tree(spark, tmp_path, log), key=lambda row: row.started_at
    )
    assert [(row.outcome, row.total_seconds) for row in rows] == [
        ("success", 1),
        ("success", 4),
        ("success", 1),
        ("error", 3),
        ("unfinished", None),
    ]


def test_rare_parent_is_retained_and_flagged(spark, tmp_path):
    log = make_call_records("train", 1000, 1010) + make_call_records("load", 1001, 1009)
    for i in range(0, 300, 10):
        log += make_call_records("handler", i, i + 3) + make_call_records(
            "load", i + 1, i + 2
        )
    rows = collect_call_tree(spark, tmp_path, log)
    parent_counts = Counter(
        (r.parent_function, r.is_usual_parent)
        for r in rows
        if r.called_function == "load"
    )
    assert parent_counts == {("handler", True): 30, ("train", False): 1}
    assert [row.own_seconds for row in rows if row.called_function == "train"] == [2]


def test_handles_overlapping_siblings_and_extreme_durations(spark, tmp_path):
    log = [
        *make_call_records("P", 0, 100),
        *make_call_records("c", 10, 20),
        *make_call_records("x", 5, 15),
        *make_call_records("y", 16, 30),
    ]
    rows = collect_call_tree(
        spark, tmp_path, log, [left("years", 0, 1e8)], [left("endless", 0, 1e300)]
    )
    assert {
        row.called_function: (row.parent_function, row.own_seconds) for row in rows
    } == {
        "P": (None, 75),
        "c": ("P", 10),
        "x": ("P", 10),
        "y": ("P", 14),
        "years": (None, 1e8),
        "endless": (None, 1e300),
    }


def test_parent_assignment_matches_brute_force(spark, tmp_path, tiny_slices):
    rng = random.Random(5)
    starts = [rng.randrange(60) for _ in range(80)]
    spans = [
        (start, -start - rng.choice([1, 2, 5, 25]), i) for i, start in enumerate(starts)
    ]
    rows = collect_call_tree(
        spark,
        tmp_path,
        [left(str(i), -neg_end, -neg_end - start) for start, neg_end, i in spans],
    )
    enclosing_spans = [
        [other for other in spans if other < span and other[1] <= span[1]]
        for span in spans
    ]
    expected = {
        str(i): str(max(candidates)[2]) if candidates else None
        for i, candidates in enumerate(enclosing_spans)
    }
    assert {row.called_function: row.parent_function for row in rows} == expected


def test_sample_log_produces_valid_call_tree(spark, data_dir):
    calls = {row.call_id: row for row in function_call_tree(spark, data_dir).collect()}
    events = {
        r["line_id"]: r["event"]
        for r in run_equivalent_sql(data_dir, "ingest_log_lines").to_pylist()
    }
    timing_ids = {
        line_id
        for line_id, event in events.items()
        if event.startswith("Function execut")
    }
    finished_ids = {
        call_id for call_id, row in calls.items() if row.outcome != "unfinished"
    }
    completion_events = {"Function completed successfully", "Function failed"}
    assert (
        timing_ids < finished_ids
        and {events[line_id] for line_id in finished_ids - timing_ids}
        <= completion_events
    )
    children = [row for row in calls.values() if row.parent_call_id is not None]
    assert children
    for child in children:
        parent = calls[child.parent_call_id]
        assert parent.instance_id == child.instance_id
        assert parent.started_at <= child.started_at
        assert (child.ended_at or child.started_at) <= parent.ended_at
    total_root_seconds = sum(
        row.total_seconds or 0 for row in calls.values() if row.parent_call_id is None
    )
    assert sum(row.own_seconds or 0 for row in calls.values()) == pytest.approx(
        total_root_seconds, rel=0.01
    )
