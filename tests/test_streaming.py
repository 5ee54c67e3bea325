"""Tests that streaming results are independent of batching, input order and restarts."""

import statistics
import time
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest
from corpuslab.jobs import discover_jobs
from corpuslab.ml import forest
from corpuslab.plans.logs import invocation_summary
from corpuslab.plans.registry import merge_registry_changes
from corpuslab.session import FOLLOW_SECONDS
from tests.support import add_table_files, at, read_table_rows


def _distinct_keys(data_dir, table, key, predicate=lambda row: True):
    return {row[key] for row in read_table_rows(data_dir, table) if predicate(row)}


def test_stream_in_follow_mode_processes_new_files(spark, tmp_path, configure):
    def write_event(event_id, accuracy):
        event = (
            event_id,
            1,
            at(event_id),
            at(0),
            "model_accuracy",
            "m",
            None,
            "1",
            accuracy,
        )
        add_table_files(tmp_path / "in", metric_events=[event])

    def wait_for_batch(batch_id):
        commit_path = tmp_path / "out" / "checkpoint" / "commits" / str(batch_id)
        deadline = time.monotonic() + 180
        while not commit_path.exists():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    configure(FOLLOW_SECONDS, 1)
    write_event(1, 0.5)
    with ThreadPoolExecutor(1) as pool:
        job = discover_jobs()["accuracy_gauge_stream"]
        future = pool.submit(job, spark, str(tmp_path / "in"), str(tmp_path / "out"))
        try:
            wait_for_batch(0)
            write_event(2, 0.75)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert [row.accuracy for row in future.result().collect()] == [0.75]
