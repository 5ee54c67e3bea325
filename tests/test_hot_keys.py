"""Skew-aware operators spread hot keys across tasks and match their standard Spark equivalents."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    last,
    lead,
    spark_partition_id,
    when,
    xxhash64,
)

from corpuslab.operators import ordered, skew
from corpuslab.operators.spans import max_covering_span_value
from corpuslab.session import ROWS_PER_SLICE
from corpuslab.sources.tables import create_local_dataframe
from corpuslab.streaming.runner import deduplicate_locally
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def rows(spark):
    pick = random.Random(5).choice
    values = [
        (
            i,
            pick(["hot", "hot", None, f"k{i % 40}"]),
            pick([None, 1, 2]),
            pick([None] * 9 + [i]),
        )
        for i in range(600)
    ]
    return create_local_dataframe(
        spark, values, "id bigint, key string, time int, value bigint"
    )


@pytest.mark.parametrize("rows_per_slice", [1, 7, 100, 10**9])
def test_scans_match_window_functions(rows, configure, rows_per_slice):
    configure(ROWS_PER_SLICE, rows_per_slice)
    value = col("value")
    ordered_window = Window.partitionBy("key").orderBy("time", "id")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    cases = {
        "number": (ordered.row_number(), count("*").over(ordered_window)),
        "running": (ordered.running_sum(col("id")), F.sum("id").over(ordered_window)),
        "total": (
            ordered.group_sum(value),
            F.sum(value).over(Window.partitionBy("key")),
        ),
        "first": (
            ordered.first_before(value),
            first(value, True).over(preceding_window),
        ),
        "last": (ordered.last_before(value), last(value, True).over(preceding_window)),
        "next": (ordered.next_value(col("id")), lead("id").over(ordered_window)),
    }
    scanned_df = ordered.scan_groups(
        rows,
        ["key"],
        ["time", "id"],
        **{name: scan for name, (scan, _) in cases.items()},
    )
    expected_df = rows.withColumns(
        {name: window_expr for name, (_, window_expr) in cases.items()}
    )
    assert_same_rows(scanned_df, expected_df.toArrow())


def test_boundary_sample_is_capped_without_affecting_results(
    rows, tiny_slices, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LANDMARKS", 3)
    assert skew.sample_by_hash(rows, xxhash64("id"), "key").num_rows == 3
    numbered = ordered.scan_groups(
        rows, ["time"], ["id"], n=ordered.row_number()
    ).collect()
    for time, size in Counter(row.time for row in numbered).items():
        assert sorted(row.n for row in numbered if row.time == time) == list(
            range(1, size + 1)
        )


@pytest.fixture
def fixed_partitions(spark):
    settings = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_hot_key_is_spread_across_partitions(spark, configure, fixed_partitions):
    configure(ROWS_PER_SLICE, 100)
    skewed_df = spark.range(20_000).withColumn("key", (col("id") < 0).cast("bigint"))
    scanned_df = ordered.scan_groups(skewed_df, ["key"], ["id"], n=ordered.row_number())
    joined_df = skew.salted_join(
        skewed_df, spark.range(3).toDF("key"), ["key"], ["id"], "inner"
    )
    for df in (scanned_df, joined_df):
        partition_ids = (
            df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
        )
        assert len(partition_ids) == 20_000
        assert max(Counter(partition_ids).values()) < 5_000


def test_sliced_scan_shuffles_keys_only_once(rows, tiny_slices):
    scanned_df = ordered.scan_groups(rows, ["key"], ["id"], n=ordered.row_number())
    node_pairs = pairwise(get_executed_plan(scanned_df).splitlines())
    (shuffle_input,) = [
        child for node, child in node_pairs if "Exchange hashpartitioning(key" in node
    ]
    assert "Project [" in shuffle_input and "_group" not in shuffle_input


def test_null_join_keys_are_spread_across_partitions(
    spark, configure, fixed_partitions
):
    configure(ROWS_PER_SLICE, 100)
    null_keys_df = spark.range(20_000).withColumn(
        "key", when(col("id") == 0, col("id"))
    )
    joined_df = skew.salted_join(
        null_keys_df, spark.range(3).toDF("key"), ["key"], ["id"], "left"
    )
    partition_ids = (
        joined_df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert len(partition_ids) == 20_000 and max(Counter(partition_ids).values()) < 5_000


def test_deduplicate_locally_reduces_duplicates_before_shuffle(spark):
    duplicates_df = spark.range(30_000, numPartitions=3).selectExpr(
        "greatest(id, 20000) AS id"
    )
    ids = deduplicate_locally(duplicates_df, ["id"]).toArrow()["id"].to_pylist()
    assert set(ids) == set(range(20_000, 30_000)) and len(ids) < 10_010


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, rows, tiny_slices, how):
    right_df = create_local_dataframe(
        spark, [("hot", 1), ("hot", 2), ("k3", 3), (None, 4)], "key string, x int"
    )
    salted_df = skew.salted_join(rows, right_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, rows.join(right_df, "key", how).toArrow())


def test_max_covering_span_value_matches_brute_force(spark, tiny_slices):
    rng = random.Random(9)
    starts = [rng.randrange(1, 300) for _ in range(120)]
    spans = [
        (i % 2, start, start + rng.choice([0, 1, 2, 7, 64]), rng.randrange(1000))
        for i, start in enumerate(starts)
    ]
    points = [(key, position) for key in range(3) for position in range(1, 400)]
    result_df = max_covering_span_value(
        create_local_dataframe(spark, points, "key int, position bigint"),
        create_local_dataframe(
            spark, spans, "key int, start bigint, stop bigint, value int"
        ),
        ["key"],
    )
    covering_values = {
        (key, p): [
            value for k, start, stop, value in spans if k == key and start <= p < stop
        ]
        for key, p in points
    }
    assert {(row.key, row.position): row.value for row in result_df.collect()} == {
        point: max(values) for point, values in covering_values.items() if values
    }


def test_span_join_avoids_broadcast_despite_small_size_estimates(spark, tiny_slices):
    points = spark.range(1, 200).selectExpr("id % 2 AS key", "id AS position")
    spans = points.selectExpr(
        "key", "position AS start", "position + 9 AS stop", "key AS value"
    )
    plan = get_executed_plan(max_covering_span_value(points, spans, ["key"]))
    (join_node,) = [line for line in plan.splitlines() if ", Inner" in line]
    assert "SortMergeJoin" in join_node
