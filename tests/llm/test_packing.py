from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from corpuslab.llm import jobs
from corpuslab.llm.packing import (
    assemble_sequences,
    best_two_fit,
    tokenize_into_pieces,
    pack_pieces,
)
from corpuslab.sources.tables import create_local_dataframe
from tests.llm.samples import (
    edge_case_documents,
    documents,
    decode_token_ids,
    make_document_rows,
    random_text,
)
from tests.support import collect_rows


def reference_best_two_fit(lengths: list[int], capacity: int) -> list[Counter]:
    """Pack individual pieces with best-two-fit, using a brute-force search over all pairs."""
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        selected = []
        for length in list(remaining):
            if sum(selected) + length <= capacity:
                selected.append(length)
                remaining.remove(length)
        available_capacity = capacity - sum(selected[:-1])
        pairs = [
            pair
            for pair in combinations(remaining, 2)
            if selected[-1] < sum(pair) <= available_capacity
        ]
        if pairs and len(selected) > 1:
            pair = max(pairs, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, selected.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            selected += pair
        sequences.append(Counter(selected))
    return sequences


def validated_sequence_lengths(rows: list[dict]) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return each sequence's length."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    return list(sequence_lengths.values())


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    # Greedy packing needs three sequences: 5 + 4, 4 + 3 + 2 and 2.
    plan = best_two_fit(Counter([5, 4, 4, 3, 2, 2]), 10)
    assert [sorted(pattern.elements()) for pattern, _ in plan] == [[2, 3, 5], [2, 4, 4]]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 20), max_size=12), st.integers(1, 6), st.integers(20, 45)
)
@example([3, 4, 13, 14, 15], 2, 32)
def test_histogram_packing_matches_reference_implementation(
    lengths, n_copies, capacity
):
    plan = best_two_fit(Counter(lengths * n_copies), capacity)
    assert [pattern for pattern, n in plan for _ in range(n)] == reference_best_two_fit(
        lengths * n_copies, capacity
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = {length: 10**12 // length for length in range(1, 513)}
    assert len(list(best_two_fit(counts, 512))) < 4 * 512


def test_packing_preserves_all_tokens_including_edge_cases(spark, encode):
    texts = [
        "a " * 63,
        "a " * 64,
        "a " * 127,
        *(random_text(seed, seed % 20) for seed in range(300)),
    ]
    rows = make_document_rows(texts) + edge_case_documents()
    pieces_df = tokenize_into_pieces(
        documents(spark, rows, "length", "piece"), jobs.default_tokenizer(), 1, 64
    )
    packed_df = pack_pieces(pieces_df.selectExpr("*", "1 AS offset", "2 AS group"), 64)
    packed_rows = collect_rows(packed_df)

    expected = Counter(
        (row[0], start // 64, start, *ids[start : start + 64])
        for row in rows
        for ids in [[*encode(row[1]), 1]]
        for start in range(0, len(ids), 64)
    )
    actual = Counter(
        (r["doc_id"], r["piece"], r["start"], *decode_token_ids(r["ids"]))
        for r in packed_rows
    )
    assert actual == expected
    assert max(validated_sequence_lengths(packed_rows)) == 64
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[r["sequence_id"]][4 * r["offset"] :].startswith(r["ids"])
        for r in packed_rows
    )


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    pieces_df = tokenize_into_pieces(
        documents(spark, []), jobs.default_tokenizer(), 1, 8
    )
    assert pack_pieces(pieces_df, 8).count() == 0
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_id int, piece int, length int"
            ),
            8,
        )


def test_job_padding_overhead_is_under_one_percent(spark, data_dir):
    lengths = validated_sequence_lengths(
        collect_rows(jobs.pack_documents(spark, data_dir))
    )
    assert max(lengths) == 4096 and len(lengths) <= 1.01 * sum(lengths) / 4096 + 1
