"""Operators for scraped samples of in-process counters, which reset to zero on process restart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
    zeroifnull,
)

from corpuslab.functions import times
from corpuslab.functions.numbers import integer_divide
from corpuslab.operators.metrics import COUNTER_LABELS
from corpuslab.operators.ordered import last_before, scan_groups

TARGET_KEYS = ("instance_id", "job")
SERIES_KEYS = (*TARGET_KEYS, *COUNTER_LABELS)

# Scrape interval in seconds per job, and the default for unlisted jobs.
SCRAPE_SECONDS = {"trainer": 10, "scorer": 30}
DEFAULT_SCRAPE_SECONDS = 15


def hourly_increases(samples: DataFrame) -> DataFrame:
    """Sum each counter's hourly increase across instances. A decrease indicates a counter reset."""
    total = col("total")
    previous = col("previous")
    lagged_df = scan_groups(
        samples.filter(total.isNotNull()).distinct(),
        SERIES_KEYS,
        ["scraped_at"],
        previous=last_before(total),
    )
    increase = when(total < previous, total).otherwise(zeroifnull(total - previous))
    hour = times.utc_hour(col("scraped_at")).alias("hour_start")
    return lagged_df.groupBy(*COUNTER_LABELS, hour).agg(
        F.sum(increase).alias("increase"),
        count_if(total < previous).alias("n_resets"),
        count("*").alias("n_samples"),
    )


def find_scrape_gaps(samples: DataFrame) -> DataFrame:
    """Find consecutive scrapes of a target that are more than 1.5 scrape intervals apart."""
    scrapes = samples.select(
        *TARGET_KEYS, col("scraped_at").alias("gap_end")
    ).distinct()
    lagged_df = scan_groups(
        scrapes, TARGET_KEYS, ["gap_end"], gap_start=last_before(col("gap_end"))
    )
    interval_by_job = create_map(
        *(lit(item) for entry in SCRAPE_SECONDS.items() for item in entry)
    )
    interval_seconds = coalesce(
        try_element_at(interval_by_job, "job"), lit(DEFAULT_SCRAPE_SECONDS)
    )
    interval_micros = interval_seconds.cast("bigint") * times.MICROS_PER_SECOND
    elapsed_micros = times.micros_between(col("gap_start"), col("gap_end"))
    rounded_intervals = integer_divide(
        2 * elapsed_micros + interval_micros, 2 * interval_micros
    )
    return lagged_df.filter(2 * elapsed_micros > 3 * interval_micros).select(
        *TARGET_KEYS,
        "gap_start",
        "gap_end",
        (rounded_intervals - 1).alias("missed_scrapes"),
    )


def is_retained(samples: DataFrame, hours: int) -> Column:
    """Return a predicate matching samples less than ``hours`` older than the latest sample.

    The cutoff is computed eagerly and embedded as a literal, which lets scans skip whole files.
    """
    latest_micros = samples.agg(unix_micros(F.max("scraped_at"))).first()[0] or 0
    cutoff = latest_micros - hours * times.SECONDS_PER_HOUR * times.MICROS_PER_SECOND
    return col("scraped_at") > timestamp_micros(lit(cutoff))


def retention_summary(retained_df: DataFrame, expired_df: DataFrame) -> DataFrame:
    """Return the retained and expired sample counts and the retained time range per series."""
    retained_timestamp = col("kept_at")
    return (
        retained_df.select(*SERIES_KEYS, col("scraped_at").alias("kept_at"))
        .unionByName(expired_df.select(*SERIES_KEYS), allowMissingColumns=True)
        .groupBy(*SERIES_KEYS)
        .agg(
            count(retained_timestamp).alias("n_kept"),
            count_if(retained_timestamp.isNull()).alias("n_dropped"),
            F.min(retained_timestamp).alias("oldest_kept"),
            F.max(retained_timestamp).alias("newest_kept"),
        )
    )
