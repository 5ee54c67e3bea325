"""Prefix sums over arbitrarily large groups, using only built-in SQL functions.

Rows need a non-null ``group``, an ``amount`` and a ``bucket`` that is non-decreasing in sort order.
Each bucket is sorted independently, and an offsets table with one row per bucket supplies the sum
of the preceding buckets. A task only needs one bucket of a group at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpuslab.llm.columns import shuffle_partitions

_BUCKETS_PER_PARTITION = 4


def bucket_count(spark: SparkSession) -> int:
    """Return a bucket count large enough to spread a single group evenly across all tasks."""
    return _BUCKETS_PER_PARTITION * shuffle_partitions(spark)


def bucket_offsets(df: DataFrame) -> DataFrame:
    """Return the sum of preceding buckets (``earlier``) and the group ``total`` for each bucket."""
    window = Window.partitionBy("group")
    bucket_sums = df.groupBy("group", "bucket").agg(F.sum("amount").alias("amount"))
    return bucket_sums.select(
        "group",
        "bucket",
        (F.sum("amount").over(window.orderBy("bucket")) - col("amount")).alias(
            "earlier"
        ),
        F.sum("amount").over(window).alias("total"),
    )


def with_prefix_sum(
    df: DataFrame, order_by: Sequence[Column | str], offsets: DataFrame | None = None
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum per group, and any extra ``offsets`` columns."""
    offsets = bucket_offsets(df) if offsets is None else offsets
    window = Window.partitionBy("group", "bucket").orderBy(*order_by)
    running_total = F.sum("amount").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        df.withColumn("before", running_total - col("amount"))
        .join(offsets, ["group", "bucket"])
        .withColumn("before", col("before") + col("earlier"))
        .drop("earlier")
    )
