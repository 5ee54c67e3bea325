"""Sharding by proportional stratified interleaving, which preserves the source mix per shard."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import call_function, col, floor, lit, struct

from corpuslab.llm.columns import (
    row_tiebreak,
    deterministic_uniform,
    unwrap_row,
    row_struct,
)
from corpuslab.llm.prefix_sums import bucket_count, with_prefix_sum


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    source: str = "source",
    keys: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within its shard.

    Each source is shuffled by a seeded hash of ``keys``, and row ``i`` of its ``n`` rows gets the
    fractional rank ``(i + 0.5) / n``. All rows are sorted by that rank and split into shards whose
    row counts differ by at most one. Any contiguous range, and therefore any shard or batch read
    from one, preserves the overall source proportions.

    Null sources and keys are treated as ordinary values. Duplicate rows each get a slot, and ties
    are broken by the remaining columns, so the result does not depend on partitioning. Existing
    ``shard`` and ``slot`` columns are replaced and all others are preserved. Empty input produces
    empty output.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    n_buckets = bucket_count(df.sparkSession)

    def rank_within_group(
        wrapped_df: DataFrame, group: Column, fraction: Column
    ) -> DataFrame:
        bucketed_df = wrapped_df.select(
            "row",
            "draw",
            group.alias("group"),
            fraction.alias("fraction"),
            floor(fraction * n_buckets).alias("bucket"),
            lit(1).alias("amount"),
        )
        return with_prefix_sum(bucketed_df, ["fraction", "draw", row_tiebreak()])

    randomized_df = df.select(
        row_struct(), deterministic_uniform(seed, *keys).alias("draw")
    )
    rank, n_rows = col("before"), col("total")
    source_ranked_df = rank_within_group(
        randomized_df, struct(col("row")[source]), col("draw")
    )
    interleaved_df = rank_within_group(source_ranked_df, lit(0), (rank + 0.5) / n_rows)

    shard = call_function("div", rank * n_shards, n_rows)
    shard_start = call_function("div", shard * n_rows + n_shards - 1, lit(n_shards))
    return unwrap_row(interleaved_df, shard=shard.cast("int"), slot=rank - shard_start)


def write_shards(sharded_df: DataFrame, location: str) -> None:
    """Write one ``shard=<n>`` partition per shard, with file name order matching slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(location)
