from __future__ import annotations

import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

from corpuslab.llm import jobs
from corpuslab.llm.sharding import assign_shards, write_shards
from tests.llm.samples import edge_case_documents, documents
from tests.support import get_executed_plan, collect_rows, read_table_rows

_SOURCE_SIZES = {"hot": 700, "warm": 250, "cold": 41, "single": 1, None: 60}
_ROWS = [
    (i, f"text {i}", "en", source)
    for source, n in _SOURCE_SIZES.items()
    for i in range(n)
]


def assert_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == s)
        for s in range(n_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert sum(map(len, slots)) == len(rows)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1


def test_rows_are_ordered_by_fractional_rank(spark):
    rows = collect_rows(
        assign_shards(documents(spark, _ROWS), 8).orderBy("shard", "slot")
    )
    assert_balanced_and_contiguous(rows, 8)
    source_counts, fractional_ranks = Counter(), []
    for row in rows:
        fractional_ranks.append(
            (source_counts[row["source"]] + 0.5) / _SOURCE_SIZES[row["source"]]
        )
        source_counts[row["source"]] += 1
    assert (
        fractional_ranks == sorted(fractional_ranks) and source_counts == _SOURCE_SIZES
    )
    source_shard_counts = Counter((row["source"], row["shard"]) for row in rows)
    assert all(
        abs(source_shard_counts[source, s] - n / 8) < 2
        for source, n in _SOURCE_SIZES.items()
        for s in range(8)
    )


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(
        spark, _ROWS + edge_case_documents(), "shard", "row", "bucket", "Slot", "a.b"
    )
    baseline_df = assign_shards(docs_df, 5)
    assert baseline_df.columns[4:] == ["row", "bucket", "a.b", "shard", "slot"]
    assert_balanced_and_contiguous(collect_rows(baseline_df), 5)
    assert Counter(row[:4] for row in baseline_df.collect()) == Counter(
        _ROWS + edge_case_documents()
    )
    assert set(baseline_df.collect()) == set(
        assign_shards(docs_df.repartition(7), 5).collect()
    )
    assert set(baseline_df.collect()) != set(
        assign_shards(docs_df, 5, seed=1).collect()
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, n_rows):
    rows = collect_rows(assign_shards(documents(spark, _ROWS[:n_rows]), 8))
    assert len(rows) == n_rows
    assert_balanced_and_contiguous(rows, 8)


def test_shards_are_written_in_slot_order(spark, tmp_path):
    write_shards(assign_shards(documents(spark, _ROWS), 2), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=1").glob("part-*"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(len(_ROWS) // 2))


def test_job_computes_sizes_and_checksums_without_python_udfs(spark, small_dir):
    result_df = jobs.shard_documents(spark, small_dir)
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_table_rows(small_dir, "documents")
    }
    assert set(result_df.select("doc_id", "size", "text_crc32").collect()) == {
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    }
