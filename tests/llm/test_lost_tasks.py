"""Test that results are unchanged when failed tasks are retried with a different row order."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext

from corpuslab.llm import jobs, token_files
from corpuslab.llm.mixing import plan_mix, with_size_and_quality
from corpuslab.llm.packing import tokenize_into_pieces, pack_pieces
from corpuslab.llm.repeats import remove_repeats
from corpuslab.llm.sharding import assign_shards
from tests.llm.samples import (
    documents,
    decode_token_ids,
    make_document_rows,
    random_text,
)
from tests.support import assert_same_rows, collect_rows

_TEXTS = [f"{random_text(seed % 7, 50)} {random_text(seed, 20)}" for seed in range(30)]


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: assign_shards(df, 3),
        lambda df: plan_mix(with_size_and_quality(df), [1], budget=0.5),
        lambda df: pack_pieces(
            tokenize_into_pieces(df, jobs.default_tokenizer(), 1, 128), 128
        ),
        remove_repeats,
    ],
    ids=["shards", "mix", "packing", "repeats"],
)
def test_operators_are_deterministic_under_task_retry(spark, operator):
    def reorder_and_fail_once(batches):
        for batch in batches:
            yield batch.take(np.random.default_rng().permutation(len(batch)))
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")

    baseline_df = documents(spark, make_document_rows(_TEXTS)).coalesce(2)
    flaky_df = baseline_df.mapInArrow(reorder_and_fail_once, baseline_df.schema)
    assert_same_rows(operator(flaky_df), operator(baseline_df).toArrow())


def test_token_files_from_failed_attempts_are_ignored(
    spark, tmp_path, monkeypatch, encode
):
    write_file = token_files._write_file

    def write_and_fail_once(*args):
        summary = write_file(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("staged loss of a task")
        return summary

    monkeypatch.setattr(token_files, "_write_file", write_and_fail_once)
    df = documents(spark, make_document_rows(_TEXTS))
    location = str(tmp_path)
    manifest = token_files.write_token_files(df, location, jobs.default_tokenizer(), 2)
    assert len(list(tmp_path.glob("*.zst"))) == 2 * manifest.count()
    actual = collect_rows(
        token_files.read_token_files(spark, location).orderBy("start")
    )
    assert [decode_token_ids(row["ids"]) for row in actual] == [
        [*encode(text), 2] for text in _TEXTS
    ]
