"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), to a fixed depth.

For any two positions, some shift smaller than ``PERIOD`` moves both into the cover. Suffixes that
start in the cover are ranked once. Any two suffixes that tie on their first ``PERIOD`` bytes can
then be ordered by comparing two of those ranks, regardless of the length of their common prefix.
Sort keys are held in memory for only one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from corpuslab.llm.batches import sliding_byte_view, is_run_start, concat_ranges

PERIOD = 32
# Every residue modulo the period is the difference of two of these.
COVER = (0, 1, 2, 3, 7, 11, 19)

_ON_COVER = np.isin(np.arange(PERIOD), COVER)
_AHEAD = np.array([np.roll(_ON_COVER, -residue) for residue in range(PERIOD)])
_SHIFT = (_AHEAD[:, None] & _AHEAD[None, :]).argmax(axis=2)
_BUCKET_SUFFIXES = 2**14


def sorted_suffixes(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array, in buckets, for the ranges given by ``starts`` and ``counts``.

    Suffixes are sorted by their first ``depth`` bytes and must all be at least that long. ``depth``
    must be at least ``PERIOD + 8``. Each bucket is paired with a mask of the suffixes that differ
    from their predecessor within those bytes.
    """
    ranks = _sample_ranks(data, starts, counts, depth - PERIOD + 1)
    # Shifted ranks can stop up to one period short of the depth; these bytes cover the remainder.
    tails = sliding_byte_view(data[depth - PERIOD :], f"S{PERIOD}")

    def compare(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        signs = np.sign(ranks[left + shift] - ranks[right + shift])
        tied = np.flatnonzero((signs == 0) & (left != right))
        tied = tied[tails[left[tied]] != tails[right[tied]]]
        signs[tied] = np.where(tails[left[tied]] < tails[right[tied]], -1, 1)
        return signs

    for suffixes, is_group_start in _iter_sorted_buckets(
        data, concat_ranges(starts, counts), PERIOD
    ):
        # Three-way quicksort, vectorized across all groups of tied suffixes.
        unsorted_idx = np.flatnonzero(is_tied(is_group_start))
        while len(unsorted_idx):
            members = suffixes[unsorted_idx]
            is_first = is_group_start[unsorted_idx]
            group_ids = np.cumsum(is_first) - 1
            group_starts = np.flatnonzero(is_first)
            pivots = members[
                (group_starts + np.append(group_starts[1:], len(members))) // 2
            ]
            partition_ids = 3 * group_ids + 1 + compare(members, pivots[group_ids])
            order = np.argsort(partition_ids, kind="stable")
            partition_ids = partition_ids[order]
            suffixes[unsorted_idx], is_group_start[unsorted_idx] = members[
                order
            ], is_run_start(partition_ids)
            unsorted_idx = unsorted_idx[
                (partition_ids % 3 != 1) & is_tied(is_run_start(partition_ids))
            ]
        yield suffixes, is_group_start


def is_tied(is_group_start: np.ndarray) -> np.ndarray:
    """Flag sorted items that equal a neighbour, given where each group of equal items starts."""
    return ~(is_group_start & np.append(is_group_start[1:], True))


def _sample_ranks(
    data: np.ndarray, starts: np.ndarray, counts: np.ndarray, depth: int
) -> np.ndarray:
    """Return the ranks of the difference cover suffixes reachable by a shift, indexed by position."""
    reachable = concat_ranges(starts, counts + PERIOD - 1)
    ranks, n_ranks = np.zeros(len(data), np.int32), 0
    for sample, is_group_start in _iter_sorted_buckets(
        data, reachable[_ON_COVER[reachable % PERIOD]], depth
    ):
        ranks[sample] = n_ranks + np.cumsum(is_group_start)
        n_ranks = ranks[sample[-1]]
    return ranks


def _iter_sorted_buckets(
    data: np.ndarray, positions: np.ndarray, depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket suffixes using 8-byte splitters and sort each bucket by the first ``depth`` bytes."""
    bucket_keys = sliding_byte_view(data, ">u8")[positions].astype(np.uint64)
    order = np.argsort(bucket_keys)
    bucket_keys = bucket_keys[order]
    positions = positions[order]
    bucket_starts = np.unique(
        np.searchsorted(bucket_keys, bucket_keys[::_BUCKET_SUFFIXES])
    )
    prefixes = sliding_byte_view(data, f"S{depth}")
    for bucket in np.split(positions, bucket_starts)[1:]:
        sort_keys = prefixes[bucket]
        order = np.argsort(sort_keys, kind="stable")
        yield bucket[order], is_run_start(sort_keys[order])
