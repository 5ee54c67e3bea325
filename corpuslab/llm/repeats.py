"""Exact substring deduplication with suffix arrays, removing every occurrence of a repeat.

Two suffixes can share a ``min_bytes`` prefix only if they have the same *anchor* (minimizer): the
fixed-length substring with the smallest hash in their first ``min_bytes``. Anchors therefore
partition the suffixes into buckets that can be sorted independently. Adjacent suffixes usually
share an anchor and are shuffled as one *run*. Suffixes in singleton buckets are never shuffled.

Buckets are hash-partitioned into blocks, and each task builds one block's suffix array at a time.
An oversized bucket, such as one caused by boilerplate, is salted across blocks. Each of those
forwards one suffix per distinct prefix to the next pass, where a longer anchor splits it further.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    lit,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslab.functions.reuse import prevent_inlining
from corpuslab.llm.batches import (
    TextChunk,
    sliding_byte_view,
    to_binary_array,
    lengths_to_offsets,
    to_flat_buffer,
    is_run_start,
    mix64,
    concat_ranges,
    split_batches,
    iter_text_chunks,
)
from corpuslab.llm.columns import (
    null_to_empty,
    shuffle_partitions,
    unwrap_row,
    row_struct,
)
from corpuslab.llm.copies import key_by_digest, distinct_texts, join_text_results
from corpuslab.llm.scratch import ScratchSpace, materialize
from corpuslab.llm.suffix_sort import PERIOD, is_tied, sorted_suffixes
from corpuslab.operators.skew import salted_join

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

_STRETCH_BYTES = 2**15
_SHARES_PER_BLOCK = 16
_PIECE_KEY = ["text_id", "offset"]
_RUN_SCHEMA = pa.schema(
    dict.fromkeys(
        ["text_id", "offset", "start", "n_suffixes", "anchor", "n_anchors"], pa.int64()
    )
)
_FRAGMENT_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "offset": pa.int64(),
        "block": pa.int64(),
        "is_shared": pa.bool_(),
        "data": pa.binary(),
    }
)
# Rows with null data are repeated spans. All other rows are input pieces for the next pass.
_MATCH_SCHEMA = pa.schema(
    {
        "text_id": pa.int64(),
        "offset": pa.int64(),
        "end": pa.int64(),
        "data": pa.binary(),
    }
)


def find_repeats(
    documents: DataFrame, *, min_bytes: int = 200, block_bytes: int = 2**21
) -> DataFrame:
    """Add ``spans``, the maximal UTF-8 byte ranges of ``text`` covered by repeated substrings.

    A substring of ``min_bytes`` is repeated if it also occurs at another position in any document,
    including overlapping positions in the same one. All occurrences are marked, and matches never
    cross document boundaries. Spans are zero-based, end-exclusive and sorted. ``block_bytes`` is
    roughly how much text a task sorts at once and does not affect the result.

    Null, empty and short texts have no spans. Duplicate rows count as repeats regardless of
    ``doc_id``, which may be null. All rows and columns are preserved, except that an existing
    ``spans`` column is replaced. Empty input returns no rows.
    """
    if min_bytes < PERIOD + 8:
        raise ValueError(f"min_bytes must be at least {PERIOD + 8}")
    with ScratchSpace(documents.sparkSession) as scratch:
        texts = distinct_texts(
            documents.where(octet_length("text") >= min_bytes), scratch
        )
        full_texts = texts.select(
            "text_id",
            lit(0).cast("bigint").alias("offset"),
            octet_length("text").cast("bigint").alias("end"),
            col("text").cast("binary").alias("data"),
            "copies",
            "digest",
        )
        span_dfs, pieces = [full_texts.where(col("copies") > 1)], full_texts
        anchor_lengths = [min_bytes // 3, min_bytes - min_bytes // 12]
        for anchor_bytes in itertools.chain(
            anchor_lengths, itertools.repeat(min_bytes)
        ):
            matches = _search(pieces, anchor_bytes, min_bytes, block_bytes, scratch)
            span_dfs.append(matches.where(col("data").isNull()))
            pieces = matches.where(col("data").isNotNull())
            if pieces.isEmpty():
                break
        spans = _merged([df.select("text_id", "offset", "end") for df in span_dfs])
        spans = materialize(key_by_digest(spans, texts))
    with_spans = join_text_results(documents, spans)
    return unwrap_row(with_spans, spans=coalesce("spans", array().cast(SPANS_TYPE)))


def remove_spans(text: Column, spans: Column) -> Column:
    """Return the bytes of ``text`` outside ``spans``. Multi-byte characters may be split."""
    return _outside(null_to_empty(text), spans, whole_characters=False)


def remove_repeats(documents: DataFrame, *, min_bytes: int = 200) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    Partially covered characters are dropped so the text stays valid UTF-8. Null text stays null.
    """
    with_spans = find_repeats(
        documents.select(row_struct(), "doc_id", "text"), min_bytes=min_bytes
    )
    text = _outside(col("text"), col("spans"), whole_characters=True).cast("string")
    cleaned = with_spans.select("row", prevent_inlining(text).alias("text"))
    return cleaned.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _outside(text: Column, spans: Column, *, whole_characters: bool) -> Column:
    def strip_spans(data: bytes, row_spans: list[dict]) -> bytes:
        bounds = [
            0,
            *(span[field] for span in row_spans for field in ("start", "end")),
            len(data),
        ]
        parts = [data[start:end] for start, end in itertools.batched(bounds, 2)]
        if whole_characters:
            return "".join(part.decode(errors="ignore") for part in parts).encode()
        return b"".join(parts)

    @arrow_udf("binary")
    def strip_spans_udf(texts: pa.Array, batch_spans: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), batch_spans.to_pylist(), strict=True)
        return pa.array(
            [data and strip_spans(data, row_spans) for data, row_spans in rows],
            pa.binary(),
        )

    # Only send texts that have spans to the Python worker.
    data = text.cast("binary")
    return coalesce(strip_spans_udf(when(size(spans) > 0, data), spans), data)


def _search(
    pieces: DataFrame,
    anchor_bytes: int,
    min_bytes: int,
    block_bytes: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run one pass over pieces (``data`` at a text ``offset``), returning ``_MATCH_SCHEMA`` rows."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            data, bounds = to_flat_buffer(batch["data"])
            chunks = iter_text_chunks(data, bounds, min_bytes, _STRETCH_BYTES)
            chunk_runs = [
                _find_anchor_runs(chunk, anchor_bytes, min_bytes) for chunk in chunks
            ]
            row, start, *rest = map(np.concatenate, zip(*chunk_runs, strict=True))
            keys = [batch[name].take(row) for name in _PIECE_KEY]
            yield pa.record_batch([*keys, start - bounds[row], *rest], _RUN_SCHEMA)

    contents = pieces.select(*_PIECE_KEY, "data")
    runs = scratch.table(contents.mapInArrow(find_runs, from_arrow_schema(_RUN_SCHEMA)))
    run_bytes = col("n_suffixes") + (min_bytes - 1)
    buckets = scratch.table(
        runs.groupBy("anchor")
        .agg(F.sum("n_anchors").alias("n_anchors"), F.sum(run_bytes).alias("n_bytes"))
        .where(col("n_anchors") > 1)
        .drop("n_anchors")
    )
    n_partitions = shuffle_partitions(pieces.sparkSession)
    n_blocks = max(
        (buckets.agg(F.sum("n_bytes")).first()[0] or 0) // block_bytes, 4 * n_partitions
    )
    n_salts = ceil(
        col("n_bytes") / max(block_bytes // _SHARES_PER_BLOCK, 4 * min_bytes)
    )
    salt = pmod(xxhash64(*_PIECE_KEY, "start"), n_salts)
    route = struct(
        col("start").cast("int").alias("start"),
        run_bytes.cast("int").alias("n_bytes"),
        pmod(xxhash64("anchor", salt), lit(n_blocks)).alias("block"),
        (n_salts > 1).alias("is_shared"),
    )
    routes = (
        salted_join(runs, buckets, ["anchor"], [*_PIECE_KEY, "start"], "inner")
        .groupBy(*_PIECE_KEY)
        .agg(collect_list(route).alias("routes"))
    )
    fragments = _join_piece_data(routes, pieces).mapInArrow(
        _extract_fragments, from_arrow_schema(_FRAGMENT_SCHEMA)
    )

    def search_block(block: pa.Table) -> pa.Table:
        return _find_block_repeats(block, min_bytes)

    blocks = fragments.repartition(n_partitions, "block").groupBy("block")
    return scratch.table(
        blocks.applyInArrow(search_block, from_arrow_schema(_MATCH_SCHEMA))
    )


def _join_piece_data(routes: DataFrame, pieces: DataFrame) -> DataFrame:
    """Join each piece's ``routes`` to its ``data``.

    Full texts are bucketed by ``digest``, so joining on it shuffles only the routes.
    """
    if "digest" in pieces.columns:
        joined = key_by_digest(routes.drop("offset"), pieces).join(pieces, "digest")
    else:
        joined = routes.join(pieces, _PIECE_KEY)
    return joined.select(*_PIECE_KEY, "routes", "data")


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Combine sliding-window aggregates of size ``width`` into ones of size ``target_width``."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left ^ (left >> 15)) * np.uint32(0x85EBCA6B) + right) * np.uint32(
        0x9E3779B1
    )


def _find_anchor_runs(
    chunk: TextChunk, anchor_bytes: int, min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return the row, start, suffix count, anchor hash and anchor count of each run in a chunk."""
    data, rows = chunk.values, chunk.rows
    hashes = _widen_windows(
        sliding_byte_view(data, "<u4").copy(), 4, anchor_bytes, _combine_hashes
    )
    indexed_hashes = hashes.astype(np.int64) << 31 | np.arange(len(hashes))
    minimizers = _widen_windows(
        indexed_hashes, 1, min_bytes - anchor_bytes + 1, np.minimum
    )
    minimizers[rows[: len(minimizers)] != rows[min_bytes - 1 :]] = -1

    starts = np.flatnonzero(is_run_start(minimizers))
    counts = np.diff(starts, append=len(minimizers))
    is_inside_text = minimizers[starts] >= 0
    starts = starts[is_inside_text]
    counts = counts[is_inside_text]
    word_offsets = np.minimum(np.arange(0, anchor_bytes, 8), anchor_bytes - 8)
    words = sliding_byte_view(data, "<u8")[
        (minimizers[starts] % 2**31)[:, None] + word_offsets
    ]
    anchors = (
        mix64(mix64(words) + word_offsets.astype(np.uint64)).sum(axis=1).view(np.int64)
    )

    # Merge consecutive occurrences of the same anchor, as in periodic text, into a single run.
    run_starts = np.flatnonzero(is_run_start(anchors) | is_run_start(rows[starts]))
    return (
        rows[starts[run_starts]],
        starts[run_starts] + chunk.start,
        np.add.reduceat(counts, run_starts),
        anchors[run_starts],
        np.diff(run_starts, append=len(starts)),
    )


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode each piece into one row per routed run, containing that run's bytes."""
    for batch in split_batches(batches, "data", 2**18):
        data, bounds = to_flat_buffer(batch["data"])
        start, n_bytes, block, is_shared = batch["routes"].flatten().flatten()
        row = np.repeat(np.arange(batch.num_rows), batch["routes"].value_lengths())
        buffer_starts = bounds[row] + start
        slices = map(slice, buffer_starts.tolist(), (buffer_starts + n_bytes).tolist())
        content = pa.array(
            map(data.tobytes().__getitem__, slices), pa.binary(), size=len(row)
        )
        offset = batch["offset"].to_numpy()[row] + start
        columns = [batch["text_id"].take(row), offset, block, is_shared, content]
        yield pa.record_batch(columns, _FRAGMENT_SCHEMA)


def _find_block_repeats(block: pa.Table, min_bytes: int) -> pa.Table:
    """Build a suffix array over a block's fragments and scan it for repeated spans."""
    data, bounds = to_flat_buffer(block["data"].combine_chunks())
    sizes = np.diff(bounds)
    is_repeated, is_forwarded = np.zeros((2, len(data)), bool)
    for suffixes, is_new_prefix in sorted_suffixes(
        data, bounds[:-1], sizes - min_bytes + 1, min_bytes
    ):
        is_repeated[suffixes[is_tied(is_new_prefix)]] = True
        is_forwarded[np.minimum.reduceat(suffixes, np.flatnonzero(is_new_prefix))] = (
            True
        )
    is_forwarded &= np.repeat(block["is_shared"].to_numpy(), sizes)

    def mask_to_spans(mask: np.ndarray, *, with_data: bool) -> pa.RecordBatch:
        edges = np.flatnonzero(np.diff(mask, prepend=False))
        start = edges[::2]
        n_bytes = edges[1::2] - edges[::2] + min_bytes - 1
        row = np.searchsorted(bounds, start, "right") - 1
        offset = block["offset"].to_numpy()[row] + start - bounds[row]
        content = pa.nulls(len(row), pa.binary())
        if with_data:
            content = to_binary_array(
                data[concat_ranges(start, n_bytes)], lengths_to_offsets(n_bytes)
            )
        text_id = block["text_id"].to_numpy()[row]
        return pa.record_batch(
            [text_id, offset, offset + n_bytes, content], _MATCH_SCHEMA
        )

    return pa.Table.from_batches(
        [
            mask_to_spans(is_repeated, with_data=False),
            mask_to_spans(is_forwarded, with_data=True),
        ]
    )


def _merged(span_dfs: list[DataFrame]) -> DataFrame:
    """Merge overlapping or adjacent spans into one sorted ``spans`` array per text."""
    window = Window.partitionBy("text_id").orderBy("offset", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        reduce(DataFrame.union, span_dfs)
        .withColumn("after_gap", col("offset") > prev_max_end)
        .withColumn("span", count_if("after_gap").over(window))
        .groupBy("text_id", "span")
        .agg(F.min("offset").alias("start"), F.max("end").alias("end"))
        .groupBy("text_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
