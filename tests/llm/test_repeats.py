from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpuslab.llm import jobs, suffix_sort
from corpuslab.llm.repeats import find_repeats, remove_repeats
from tests.llm.samples import (
    edge_case_documents,
    documents,
    replace_random_words,
    make_document_rows,
    random_text,
)
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    run_equivalent_sql,
)


def brute_force_spans(
    texts: list[str | None], width: int
) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + width] for i in range(len(data) - width + 1)] for data in encoded
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    spans = []
    for data, doc_windows in zip(encoded, windows, strict=True):
        repeat_mask = bytearray(len(data))
        for start in (i for i, window in enumerate(doc_windows) if counts[window] > 1):
            repeat_mask[start : start + width] = b"x" * width
        spans.append([match.span() for match in re.finditer(b"x+", repeat_mask)])
    return spans


def assert_matches_brute_force(spark, rows, min_bytes=200, **options):
    actual = collect_rows(
        find_repeats(documents(spark, rows), min_bytes=min_bytes, **options)
    )
    expected = brute_force_spans([row[1] for row in rows], min_bytes)
    assert Counter(
        (row["doc_id"], *((span["start"], span["end"]) for span in row["spans"]))
        for row in actual
    ) == Counter((row[0], *spans) for row, spans in zip(rows, expected, strict=True))


@settings(max_examples=150, deadline=None, database=None)
@given(
    parts=st.lists(
        st.sampled_from([b"\0" * 37, b"ab" * 21, b"\xff", b"\0", b"a" * 64]),
        max_size=14,
    ),
    depth=st.integers(40, 110),
)
def test_sorts_suffixes_and_detects_ties(parts, depth):
    text = b"".join(parts).ljust(depth, b"z")
    n_suffixes = len(text) - depth + 1
    buckets = suffix_sort.sorted_suffixes(
        np.frombuffer(text, np.uint8), np.array([0]), np.array([n_suffixes]), depth
    )
    suffixes, is_new_prefix = map(np.concatenate, zip(*buckets, strict=True))
    prefixes = [text[start : start + depth] for start in suffixes]
    assert sorted(suffixes) == list(range(n_suffixes))
    assert prefixes == sorted(prefixes)
    assert is_new_prefix.tolist() == [
        a != b for a, b in zip(prefixes, [None, *prefixes])
    ]


def test_large_block_is_sorted_in_multiple_buckets():
    text = (random_text(1, 5_000) * 2).encode()
    data = np.frombuffer(text, np.uint8)
    counts = np.array([len(text) - 199])
    buckets = [
        suffixes
        for suffixes, _ in suffix_sort.sorted_suffixes(data, 0 * counts, counts, 200)
    ]
    prefixes = [text[start : start + 200] for start in np.concatenate(buckets)]
    assert len(buckets) > 2 and prefixes == sorted(prefixes)


def test_handles_boundaries_overlaps_and_edge_cases(spark):
    at_threshold = random_text(1, 99)[:200]
    below_threshold = random_text(2, 99)[:199]
    split_passage = random_text(3, 99)[:300]
    first = random_text(4, 99)[:200]
    second = random_text(5, 99)[:200]
    texts = [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
        random_text(6, 50) + split_passage[:150],
        split_passage[150:] + random_text(7, 50),
        split_passage,
        first,
        second,
        first + second,
        f"{first}|{second}",
        "x" * 200,
        "y" * 201,
        "abc" * 40_000,
        f"{random_text(8, 60)} and again {random_text(8, 60)}",
        "é" * 150 + "ß",
        random_text(9010, 60_000)[32_000:99_000],
    ]
    assert_matches_brute_force(spark, make_document_rows(texts) + edge_case_documents())


def test_skewed_passages_are_split_across_blocks_and_passes(spark, tiny_slices):
    boilerplate = random_text(1, 45)
    rng = random.Random(2)
    padding = ("".join(rng.choices("ab", k=rng.randrange(30))) for _ in iter(int, 1))
    texts = [
        next(padding) + boilerplate[: rng.choice([50, 70, 300])] + next(padding)
        for _ in range(90)
    ]
    texts += [replace_random_words(random_text(3, 80), seed, 2) for seed in range(30)]
    assert_matches_brute_force(
        spark, make_document_rows(texts), min_bytes=60, block_bytes=16_000
    )


def test_removal_respects_utf8_boundaries_and_preserves_other_columns(spark):
    shared = random_text(1, 60)
    rows = make_document_rows([f"aé{shared}üb", f"cũ{shared}öd", None, "", "short"])
    deduped_df = remove_repeats(documents(spark, rows, "spans", "row", "digest"))
    assert deduped_df.columns == [
        "doc_id",
        "text",
        "lang",
        "source",
        "spans",
        "row",
        "digest",
    ]
    actual = {
        row["doc_id"]: (row["text"], row["spans"]) for row in collect_rows(deduped_df)
    }
    assert actual == dict(
        enumerate((text, "spans") for text in ["ab", "cd", None, "", "short"])
    )
    # A downstream filter must not re-evaluate the removal UDF in a second Python worker.
    assert (
        get_executed_plan(deduped_df.filter("text != ''")).count("ArrowEvalPython") == 1
    )


def test_handles_empty_input_and_rejects_too_small_min_bytes(spark):
    assert find_repeats(documents(spark, [], "spans")).count() == 0
    with pytest.raises(ValueError, match="at least"):
        find_repeats(documents(spark, []), min_bytes=10)


def test_job_matches_equivalent_sql(spark, small_dir):
    expected = run_equivalent_sql(small_dir, "remove_repeated_passages")
    assert_same_rows(jobs.remove_repeated_passages(spark, small_dir), expected)
