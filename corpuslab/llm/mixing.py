"""Mix sources to target weights using full epochs and Efraimidis-Spirakis sampling."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from corpuslab.llm.columns import (
    row_tiebreak,
    deterministic_uniform,
    unwrap_row,
    row_struct,
    word_count,
)
from corpuslab.llm.prefix_sums import bucket_count, bucket_offsets, with_prefix_sum
from corpuslab.llm.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# Prose heuristics: minimum word count and typical bytes per word, including whitespace.
_PROSE_WORDS = 50
_PROSE_BYTES_PER_WORD = (4, 12)
_LEAST_QUALITY, _MOST_QUALITY = 1e-6, 1e6


def with_size_and_quality(documents: DataFrame) -> DataFrame:
    """Add ``size`` (the word count of ``text``) and a baseline heuristic ``quality`` weight.

    The weight starts at 1 and is halved for each of: short text, atypical mean word length.
    """
    size = col("size")
    is_typical = try_divide(octet_length("text"), size).between(*_PROSE_BYTES_PER_WORD)
    n_penalties = (size < _PROSE_WORDS).cast("int") + when(is_typical, 0).otherwise(1)
    with_size = documents.withColumn("size", word_count(col("text")))
    return with_size.withColumn("quality", F.pow(lit(0.5), n_penalties))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    budget: float = 1.0,
    max_epochs: int = 2,
    keys: Sequence[str] = ("doc_id",),
    seed: int = 42,
) -> DataFrame:
    """Add ``copies`` (how many times a document is sampled), ``source_size`` and ``target``.

    Requires ``source``, ``size`` and ``quality`` columns. ``weights`` is either a mapping from
    source to weight (unlisted sources get 0) or a sequence assigned cyclically to sources in code
    point order, nulls last. The total allocated is ``budget`` times the corpus size. Each target is
    capped at ``max_epochs`` times its source's size, and the excess is redistributed by weight.

    Each source contributes as many full epochs as fit its target. The remainder is filled by
    weighted sampling without replacement, using the key ``-ln(u) / quality``, where ``u`` comes
    from a seeded hash of ``keys``. Whole documents are selected in key order while they bring the
    source closer to its target, so the error is at most half a document.

    A null source forms its own group. Null or negative sizes count as 0. Null or NaN quality counts
    as 1, and non-positive quality sorts last. Duplicate rows are separate documents, and ties are
    broken on the remaining columns, so results are deterministic. Input columns are preserved
    unless they share a name with one of the three new columns. Empty input returns no rows.
    """
    if budget < 0 or max_epochs < 1:
        raise ValueError(
            "The budget must not be negative, and max_epochs must be at least 1"
        )
    quality = nanvl(coalesce(col("quality").cast("double"), lit(1.0)), lit(1.0))
    quality = least(greatest(quality, lit(_LEAST_QUALITY)), lit(_MOST_QUALITY))
    keyed = documents.select(
        row_struct(),
        struct(col("source").cast("string").alias("source")).alias("group"),
        greatest(col("size").cast("bigint"), lit(0)).alias("amount"),
        (-log(deterministic_uniform(seed, *keys)) / quality).alias("key"),
    )
    # Bucket on a log scale so keys stay spread out regardless of the scale of the quality weights.
    bucket = floor(log("key") * bucket_count(documents.sparkSession) / 2)
    keyed = keyed.withColumn("bucket", coalesce(bucket, lit(0)))

    offsets = materialize(bucket_offsets(keyed))
    targets = _compute_targets(
        offsets.select("group", "total").distinct(), weights, budget, max_epochs
    )
    cumulative = with_prefix_sum(
        keyed, ["key", row_tiebreak()], offsets.join(targets, "group")
    )

    target = col("target")
    source_size = col("total")
    epochs = zeroifnull(floor(try_divide(target, source_size)))
    is_sampled = col("before") + col("amount") / 2 < target - epochs * source_size
    copies = (epochs + is_sampled.cast("int")).cast("int")
    return unwrap_row(cumulative, source_size=source_size, target=target, copies=copies)


def expand_mix_plan(plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per copy, with a zero-based ``epoch`` column."""
    epochs = sequence(lit(0), col("copies") - 1)
    return plan.filter(col("copies") > 0).withColumn("epoch", explode(epochs))


def _source_weight(source: Column, weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "Give at least one weight, and only finite weights of 0 or more"
        )
    weight_array = array(*(lit(float(value)) for value in values))
    if isinstance(weights, Mapping):
        matches = array(*(source.eqNullSafe(lit(name)) for name in weights))
        return zeroifnull(
            get(weight_array, array_position(matches, True).cast("int") - 1)
        )
    source_index = row_number().over(Window.orderBy(source.asc_nulls_last())) - 1
    return weight_array[source_index % len(values)]


def _compute_targets(
    sources: DataFrame, weights: Weights, budget: float, max_epochs: int
) -> DataFrame:
    """Compute each source's ``target`` by water-filling, given one row per source.

    Sources reach their caps in order of cap / weight. For each source, assume all preceding sources
    are capped and compute the remaining budget per unit weight. The maximum is the actual share.
    """
    weight, cap = col("weight"), col("cap")
    weighted = sources.withColumns(
        {
            "weight": _source_weight(col("group.source"), weights),
            "cap": col("total") * float(max_epochs),
        }
    )
    cap_order = Window.orderBy(try_divide(cap, weight).asc_nulls_last(), "group")
    preceding = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget_left = budget * F.sum("total").over(all_rows) - zeroifnull(
        F.sum(cap).over(preceding)
    )
    weight_left = F.sum(weight).over(all_rows) - zeroifnull(
        F.sum(weight).over(preceding)
    )
    shares = weighted.withColumn(
        "share", when(weight > 0, try_divide(budget_left, weight_left))
    )
    share = zeroifnull(F.max("share").over(all_rows))
    return shares.select("group", least(cap, share * weight).alias("target"))
