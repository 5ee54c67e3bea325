"""Compute 64-bit hashes of word shingles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from corpuslab.llm.batches import (
    sliding_byte_view,
    to_flat_buffer,
    mix64,
    concat_ranges,
    sorted_distinct,
)

_LOW_BYTES = np.array([256**n - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's shingles of ``n_words`` words.

    Texts must be non-null. They are split on ASCII whitespace, and only ASCII letters are
    lowercased. A text shorter than ``n_words`` produces a single shingle, or none if it has no
    words.
    """
    word_hashes, offsets = _word_hashes(pc.ascii_lower(texts))
    word_counts = np.diff(offsets)
    # Zero padding after each text stops shingles from spanning texts and completes short shingles.
    starts = offsets[:-1] + (n_words - 1) * np.arange(len(word_counts))
    padded = np.zeros(
        len(word_hashes) + (n_words - 1) * (len(word_counts) + 1), np.uint64
    )
    padded[concat_ranges(starts, word_counts)] = word_hashes
    shingles = np.zeros(len(padded) - n_words + 1, np.uint64)
    for i in range(n_words):
        shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + padded[i:][
            : len(shingles)
        ]
    shingles = shingles.view(np.int64)
    ends = starts + np.maximum(word_counts - n_words + 1, word_counts > 0)
    return [
        sorted_distinct(shingles[span])
        for span in map(slice, starts.tolist(), ends.tolist())
    ]


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes in input order, and each text's offsets into it."""
    padded = pc.binary_join_element_wise(
        texts, pa.scalar(" " * 8, texts.type), pa.scalar("", texts.type)
    )
    data, offsets = to_flat_buffer(padded)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    windows = sliding_byte_view(data, "<u8")

    def hash_chunks(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = windows[positions] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return mix64(mix64(chunks) + remaining_bytes.view(np.uint64))

    hashes = hash_chunks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_chunks)
    chunk_offsets = 8 * concat_ranges(np.ones_like(long_words), n_extra_chunks)
    np.add.at(
        hashes,
        word_idx,
        hash_chunks(
            starts[word_idx] + chunk_offsets, lengths[word_idx] - chunk_offsets
        ),
    )
    return hashes, np.searchsorted(starts, offsets)
