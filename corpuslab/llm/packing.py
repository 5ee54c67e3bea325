"""Pack documents into training sequences using best-two-fit bin packing.

Bin packing depends only on piece lengths, which are bounded by the sequence capacity. Spark builds
a length histogram, the algorithm runs once on the driver, and Spark assigns pieces to the resulting
slots. This packs the whole corpus globally, with a plan whose size is bounded independently of the
corpus size.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    floor,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from corpuslab.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    split_batches,
)
from corpuslab.llm.columns import null_to_empty, row_tiebreak, unwrap_row, row_struct
from corpuslab.llm.prefix_sums import bucket_count, with_prefix_sum
from corpuslab.llm.scratch import materialize
from corpuslab.llm.tokens import broadcast_encoder
from corpuslab.sources.tables import create_local_dataframe

_PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)
_PLACEMENT_SCHEMA = """
    length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, first_sequence bigint,
    first_offset bigint"""


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_file: str, eos_id: int, capacity: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``eos_id``, and split it only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). All but a document's last piece have ``capacity`` tokens.

    Null or empty text produces only the EOS token. Rows with null or duplicate ids are treated as
    separate documents. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, eos_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, offsets = encoder.value.encode(batch["text"])
            sizes = np.diff(offsets)
            n_pieces = -(-sizes // capacity)
            row = np.repeat(np.arange(len(sizes)), n_pieces)
            piece = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            length = np.minimum(sizes[row] - piece * capacity, capacity)
            metadata = [
                batch["doc_id"].take(row),
                piece.astype(np.int32),
                piece * capacity,
                length,
            ]
            yield pa.record_batch(
                [*metadata, to_binary_array(token_ids, lengths_to_offsets(length))],
                _PIECE_SCHEMA,
            )

    texts = documents.select(
        col("doc_id").cast("bigint"), null_to_empty("text").alias("text")
    )
    return texts.mapInArrow(tokenize_and_split, from_arrow_schema(_PIECE_SCHEMA))


def pack_pieces(
    pieces: DataFrame, capacity: int, *, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack rows by ``length``, adding ``sequence_id`` and ``offset`` (both contiguous from 0).

    Each sequence is filled greedily with the longest pieces that fit. Its smallest piece is then
    swapped for the best-fitting pair of unpacked pieces, if that leaves less unused space.

    Lengths must be between 1 and ``capacity``. Equal-length pieces are ordered by a hash of
    ``keys`` (which may be null), then by the remaining columns. Duplicate rows are packed
    separately. Input columns are preserved unless they share a name with one of the two new
    columns. Empty input returns no rows.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    length = col("length").cast("bigint")
    counts = dict(
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in counts:
        raise ValueError(f"Every piece must have a length from 1 to {capacity}")

    # Rank frequent lengths across multiple buckets to avoid skew; rare lengths need only one.
    bucket_size = sum(counts.values()) // bucket_count(spark) + 1
    bucket_counts = [(size, count // bucket_size + 1) for size, count in counts.items()]
    bucketed = (
        pieces.select(
            row_struct(), length.alias("group"), xxhash64(*keys).alias("draw")
        )
        .join(
            broadcast(
                create_local_dataframe(
                    spark, bucket_counts, "group bigint, n_buckets bigint"
                )
            ),
            "group",
        )
        .withColumn("bucket", floor((col("draw") / 2.0**64 + 0.5) * col("n_buckets")))
        .withColumn("amount", lit(1))
    )
    ranked = with_prefix_sum(bucketed, ["draw", row_tiebreak()])

    placements = create_local_dataframe(
        spark, _places(counts, capacity), _PLACEMENT_SCHEMA
    )
    rank = col("before") - col("first_rank")
    n_slots = col("end_rank") - col("first_rank")
    join_condition = (col("group") == col("length")) & (rank >= 0) & (rank < n_slots)
    # Assign consecutive ranks round-robin to spread copies of a document across sequences.
    n_sequences = call_function("div", n_slots, col("per_sequence"))
    return unwrap_row(
        ranked.join(broadcast(placements), join_condition),
        sequence_id=col("first_sequence") + rank % n_sequences,
        offset=col("first_offset")
        + call_function("div", rank, n_sequences) * col("length"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


class _LengthHistogram:
    """Counts of remaining pieces by length, with a sorted list of the available lengths."""

    def __init__(self, counts: Mapping[int, int]) -> None:
        self.counts = Counter(counts)
        self.lengths = sorted(counts)

    def take(self, length: int, n: int) -> None:
        """Remove ``n`` pieces of the given length, or add them back if ``n`` is negative."""
        if not self.counts[length]:
            insort(self.lengths, length)
        self.counts[length] -= n
        if not self.counts[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def longest(self, capacity: int) -> int:
        """Return the longest available length that fits in ``capacity``, or 0 if none does."""
        index = bisect_right(self.lengths, capacity)
        return self.lengths[index - 1] if index else 0

    def best_pair(self, capacity: int) -> tuple[int, ...]:
        """Return the pair of lengths with the largest sum within ``capacity``, or ``()``.

        Ties go to the pair with the smallest difference.
        """
        best: tuple[int, ...] = ()
        for short in reversed(
            self.lengths[: bisect_right(self.lengths, capacity // 2)]
        ):
            long = self.longest(capacity - short)
            if (long > short or self.counts[short] > 1) and short + long > sum(best):
                best = (long, short)
                if short + long == capacity:
                    break
        return best


def best_two_fit(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each packing pattern and how many sequences use it.

    The algorithm would repeat a pattern while enough pieces remain, so all those sequences are
    emitted in one iteration. Each iteration exhausts a length or leaves less than one sequence's
    worth of it, which bounds the iteration count by a small multiple of ``capacity``.
    """
    unpacked = _LengthHistogram(counts)
    while unpacked.lengths:
        pattern, gap = Counter(), capacity
        while length := unpacked.longest(gap):
            pattern[length] = min(unpacked.counts[length], gap // length)
            unpacked.take(length, pattern[length])
            gap -= length * pattern[length]

        smallest = min(pattern)
        pair = unpacked.best_pair(gap + smallest) if gap and pattern.total() > 1 else ()
        # Repeating the swap requires the swapped-out piece to be available, so reserve one.
        reserved = Counter({smallest: int(sum(pair) > smallest)})
        if reserved[smallest]:
            for length, n in ((smallest, -1), (pair[0], 1), (pair[1], 1)):
                pattern[length] += n
                unpacked.take(length, n)
            pattern = +pattern

        n_repeats = min(
            (unpacked.counts[length] - reserved[length]) // n
            for length, n in pattern.items()
        )
        for length, n in pattern.items():
            unpacked.take(length, n * n_repeats)
        yield pattern, 1 + n_repeats


def _places(counts: Mapping[int, int], capacity: int) -> Iterator[tuple[int, ...]]:
    """Yield ``_PLACEMENT_SCHEMA`` rows that map rank ranges within each length to sequences."""
    n_placed, first_sequence = Counter(), 0
    for pattern, n_sequences in best_two_fit(counts, capacity):
        offset = 0
        for length, n in pattern.items():
            first_rank = n_placed[length]
            n_placed[length] += n * n_sequences
            yield length, first_rank, n_placed[length], n, first_sequence, offset
            offset += length * n
        first_sequence += n_sequences
