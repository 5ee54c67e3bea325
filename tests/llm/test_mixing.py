from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from corpuslab.llm import jobs, stages
from corpuslab.llm.mixing import expand_mix_plan, plan_mix, with_size_and_quality
from corpuslab.sources.tables import create_local_dataframe
from tests.llm.samples import edge_case_documents, documents, random_text
from tests.support import add_table_files, get_executed_plan, collect_rows


def make_sized_documents_df(spark, rows):
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return create_local_dataframe(
        spark,
        rows_with_ids,
        "doc_id bigint, source string, size bigint, quality double",
    )


def assert_near_targets(rows: list[dict]) -> None:
    """Assert each source is within half a document of its target, with copy counts at most 1 apart."""
    by_source = defaultdict(list)
    for row in rows:
        by_source[row["source"]].append(row)
    for source_rows in by_source.values():
        sizes = [row["size"] or 0 for row in source_rows]
        sampled_size = sum(
            size * row["copies"] for size, row in zip(sizes, source_rows, strict=True)
        )
        assert abs(sampled_size - source_rows[0]["target"]) <= max(sizes) / 2 + 1e-6
        assert {row["source_size"] for row in source_rows} == {sum(sizes)}
        copies = [row["copies"] for row in source_rows]
        assert max(copies) - min(copies) <= 1 and max(copies) <= 2


def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # The weights are 3, 1, 2, 3 and the budget is 3,600. "B" is capped at 200. Its excess pushes
    # the null source above its cap of 1,400, and the remaining 2,000 are split 1:2.
    counts = {"B": 10, "a": 80, "é": 80, None: 70}
    df = make_sized_documents_df(
        spark, [(source, 10, 1.0) for source, n in counts.items() for _ in range(n)]
    )
    plan = plan_mix(df, (3, 1, 2), budget=1.5)
    rows = collect_rows(plan)
    assert {row["source"]: row["target"] for row in rows} == pytest.approx(
        {"B": 200, "a": 2000 / 3, "é": 4000 / 3, None: 1400}
    )
    assert_near_targets(rows)
    assert sorted(expand_mix_plan(plan).select("doc_id", "epoch").collect()) == sorted(
        (row["doc_id"], epoch) for row in rows for epoch in range(row["copies"])
    )


def test_sampling_is_weighted_by_quality(spark):
    rows = [("web", 1, quality) for quality in (1.0, 3.0, 0.0) for _ in range(4000)]
    plan = plan_mix(
        make_sized_documents_df(spark, [*rows, ("other", 0, 1.0)]),
        {"web": 1},
        budget=5500 / 12000,
    )
    sampled_counts = Counter(
        row["quality"] for row in collect_rows(expand_mix_plan(plan))
    )
    # When half of the weight-1 sampling keys fall below the cutoff, 1 - 1/8 of the weight-3 keys do.
    assert sampled_counts == pytest.approx({1.0: 2000, 3.0: 3500}, rel=0.04)


def test_mix_handles_null_sizes_invalid_qualities_and_unweighted_sources(spark):
    rows = [
        ("a", None, None),
        ("a", 5, float("nan")),
        ("a", 7, -1.0),
        ("b", 9, 1.0),
        (None, 0, 1.0),
    ]
    plan = collect_rows(
        plan_mix(make_sized_documents_df(spark, rows), {"a": 1, None: 5}, budget=10)
    )
    assert {row["source"]: row["target"] for row in plan} == {"a": 24, "b": 0, None: 0}
    assert_near_targets(plan)


def test_mix_of_edge_case_rows_is_independent_of_partitioning(spark):
    rows = edge_case_documents() + [(7, "the same row", "en", "flood")] * 300
    df = with_size_and_quality(documents(spark, rows, "target", "key", "group", "row"))
    plan = plan_mix(df, (3, 1, 2), budget=0.01)
    plan_rows = collect_rows(plan)
    assert all(
        row["size"] == len((row["text"] or "").encode().split()) for row in plan_rows
    )
    assert_near_targets(plan_rows)
    repartitioned_plan = plan_mix(df.repartition(5), (3, 1, 2), budget=0.01)
    assert len(plan_rows) == len(rows) and Counter(plan.collect()) == Counter(
        repartitioned_plan.collect()
    )


def test_documents_with_duplicate_ids_get_independent_sampling_keys(spark, tmp_path):
    df = documents(
        spark, [(None, random_text(i, 49 + i % 2), "en", "web") for i in range(2000)]
    )
    folder = add_table_files(tmp_path, documents=df.toArrow())
    n_reported = (
        jobs.mix_sources(spark, folder).where("size = 49 AND copies = 2").count()
    )
    text_counts = Counter(
        row["text"] for row in collect_rows(stages.mix_to_weights(spark, df, folder))
    )
    n_repeated = sum(
        n == 2 and len(text.split()) == 49 for text, n in text_counts.items()
    )
    # Short texts have half the weight. When half of all texts are sampled, the unsampled fraction x
    # of short texts satisfies x + x^2 = 1. With one shared random draw, almost none would be sampled.
    assert [n_reported, n_repeated] == pytest.approx([382, 382], rel=0.1)


def test_empty_input_and_invalid_weights(spark):
    assert plan_mix(make_sized_documents_df(spark, []), [1]).count() == 0
    with pytest.raises(ValueError, match="weight"):
        plan_mix(make_sized_documents_df(spark, []), {"web": -1})


def test_job_allocates_full_budget_without_python_udfs(spark, data_dir):
    result = jobs.mix_sources(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result))
    rows = collect_rows(result)
    assert_near_targets(rows)
    targets = {row["source"]: row["target"] for row in rows}
    assert sum(targets.values()) == pytest.approx(
        1.5 * sum(row["size"] for row in rows)
    )
