"""Spark session setup and tuning settings for the jobs."""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned Spark session. The defaults affect performance, not results."""
    builder = SparkSession.builder.appName("corpuslab")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@dataclass(frozen=True)
class IntSetting:
    """An integer session setting.

    All settings except ``REPEAT_HOURS`` control how work is divided and do not affect results.
    """

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Skew threshold: a key with more rows than this is split across multiple tasks.
ROWS_PER_SLICE = IntSetting("spark.corpuslab.rowsPerSlice", 100_000)
# Maximum non-zero feature values a task holds while building a forest's remaining subtrees.
VALUES_PER_TASK = IntSetting("spark.corpuslab.forest.valuesPerTask", 4_000_000)
# Maximum bytes of text per term-counting task. Its count tables use about 50x as much memory.
TEXT_BYTES_PER_TASK = IntSetting("spark.corpuslab.terms.textBytesPerTask", 8 * 1024**2)
# Tables used for key lookups are hash-partitioned into 2**bits directories, at most 2**12.
BUCKET_BITS = IntSetting("spark.corpuslab.bucketBits", 4)
# Maximum input bytes per streaming micro-batch.
BYTES_PER_BATCH = IntSetting("spark.corpuslab.stream.bytesPerBatch", 256 * 1024**3)
# Polling interval for new files, in seconds. With 0, a stream processes available data and stops.
FOLLOW_SECONDS = IntSetting("spark.corpuslab.stream.followSeconds", 0)
# Hours a stream retains an id for deduplication. With 0, ids never expire.
REPEAT_HOURS = IntSetting("spark.corpuslab.stream.repeatHours", 0)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
