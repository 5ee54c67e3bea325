"""Model registry operators for model versions and their stage transitions."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    create_map,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    struct,
    translate,
    try_element_at,
    when,
)

from corpuslab.functions.numbers import descending_sort_key, with_four_decimals
from corpuslab.operators import ordered
from corpuslab.operators.ordered import scan_groups
from corpuslab.operators.spans import max_covering_span_value
from corpuslab.sources.storage import materialized

# Canonical stage names, as stored in the registry.
NO_STAGE = "None"
STAGING = "Staging"
PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGES = (NO_STAGE, STAGING, PRODUCTION, ARCHIVED)
REGISTER = "register"
TRANSITION = "transition"
DELETE = "delete"
READY = "READY"
DEFAULT_MODEL_NAME = "text-classifier"
DESCRIPTION_PREFIX = "Text classification model with accuracy "

VERSION_KEYS = ("model_name", "version")
VERSION_COLUMNS = (
    *VERSION_KEYS,
    "run_id",
    "status",
    "stage",
    "created_at",
    "updated_at",
    "description",
)
# Rows for pre-existing versions have nulls in these columns, so they sort first.
_CHANGE_ORDER = ("changed_at", "change_id")


def normalize_stage(raw_stage: Column) -> Column:
    """Return the canonical stage name, or null if unrecognized. Only ASCII case is ignored."""
    stage_map = create_map(
        *(lit(item) for stage in STAGES for item in (stage.lower(), stage))
    )
    lowercased = translate(raw_stage, string.ascii_uppercase, string.ascii_lowercase)
    return try_element_at(stage_map, lowercased)


def _to_transitions(changes: DataFrame) -> DataFrame:
    """Add the version state that each change would produce. Deletions get a null stage."""
    action = col("action")
    target_stage = when(action == TRANSITION, normalize_stage(col("stage")))
    return changes.withColumns(
        {
            "stage": when(action == REGISTER, NO_STAGE).otherwise(target_stage),
            "typed_stage": col("stage"),
            "status": lit(READY),
            "created_at": col("changed_at"),
            "updated_at": col("changed_at"),
        }
    )


def versions_from_registrations(registrations: DataFrame) -> DataFrame:
    """Build version rows from registrations, assuming their version numbers are unused."""
    return _to_transitions(registrations).select(
        *VERSION_COLUMNS, lit(False).alias("deleted")
    )


def replay_changes(versions: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay ``changes`` against ``versions`` in time order, validating each change.

    Returns the deduplicated changes with a rejection ``reason`` (null if applied), plus a
    synthetic registration with a null ``change_id`` for each row of ``versions``.

    No iteration is needed: a version exists after its first registration and is deleted by any
    later deletion. Both can be derived from the preceding rows, whether applied or rejected.
    """
    action = col("action")
    is_register = col("action") == REGISTER
    existing = versions.withColumn("action", lit(REGISTER))
    sort_key = struct(*_CHANGE_ORDER)
    history = scan_groups(
        _to_transitions(changes.distinct()).unionByName(
            existing, allowMissingColumns=True
        ),
        VERSION_KEYS,
        _CHANGE_ORDER,
        registered=ordered.first_before(when(is_register, sort_key)),
        last_deletion=ordered.last_before(when(action == DELETE, sort_key)),
    )
    is_registered = col("registered").isNotNull()
    reason = (
        when(is_register, when(is_registered, "already_registered"))
        .when(~action.isin(TRANSITION, DELETE), "unknown_action")
        .when(~is_registered, "unknown_version")
        .when(col("last_deletion") > col("registered"), "deleted_version")
        .when((action == TRANSITION) & col("stage").isNull(), "unknown_stage")
    )
    return history.withColumn("reason", reason).drop("registered", "last_deletion")


def _filter_applied_changes(replayed: DataFrame) -> DataFrame:
    return replayed.filter(col("reason").isNull())


def final_versions(replayed: DataFrame) -> DataFrame:
    """Return the state after a replay of every version ever registered, with a ``deleted`` flag."""
    sort_key = struct(*_CHANGE_ORDER)
    registration = struct("run_id", "status", "created_at", "description")
    return (
        _filter_applied_changes(replayed)
        .groupBy(*VERSION_KEYS)
        .agg(
            min_by(registration, sort_key).alias("registration"),
            max_by("stage", when(col("action") != DELETE, sort_key)).alias("stage"),
            max_by("updated_at", sort_key).alias("updated_at"),
            bool_or(col("action") == DELETE).alias("deleted"),
        )
        .select("*", "registration.*")
        .select(*VERSION_COLUMNS, "deleted")
    )


def stage_periods(replayed: DataFrame) -> DataFrame:
    """Build each version's stage history (SCD Type 2), with periods numbered chronologically."""
    applied = _filter_applied_changes(replayed).select(
        *VERSION_KEYS, *_CHANGE_ORDER, "stage", "updated_at"
    )
    with_previous_stage = scan_groups(
        materialized(applied),
        VERSION_KEYS,
        _CHANGE_ORDER,
        was=ordered.last_before(col("stage")),
    )
    # A deletion has a null stage, so it closes the current period without opening a new one.
    stage_changes = with_previous_stage.filter(~col("stage").eqNullSafe(col("was")))
    periods = scan_groups(
        materialized(stage_changes),
        VERSION_KEYS,
        _CHANGE_ORDER,
        period_no=ordered.row_number(),
        valid_to=ordered.next_value(col("updated_at")),
    )
    return periods.filter(col("stage").isNotNull()).select(
        *VERSION_KEYS,
        col("period_no").cast("int"),
        "stage",
        col("updated_at").alias("valid_from"),
        "valid_to",
    )


def serving_timeline(replayed: DataFrame) -> DataFrame:
    """Return the highest version per model and stage after each change that may affect it.

    Rows are ordered by ``position``. ``changed_at`` is null for the initial state, and
    ``version`` is null while the stage is empty.

    A version whose period in a stage is open-ended supersedes all lower versions from then on, so
    their later changes are pruned. Open-ended periods need only a running maximum; bounded periods
    are converted to spans.
    """
    keys = ["model_name", "stage"]
    applied = _filter_applied_changes(replayed).select(
        *VERSION_KEYS, *_CHANGE_ORDER, "stage", "run_id"
    )
    periods = scan_groups(
        materialized(applied),
        VERSION_KEYS,
        _CHANGE_ORDER,
        first_step=ordered.first_before(struct("run_id")),
        left=ordered.next_value(struct("changed_at")),
    ).filter(col("stage").isNotNull())
    run_id = coalesce("first_step", struct("run_id"))["run_id"]
    boundaries = periods.select(
        *keys,
        struct("version", run_id.alias("run_id"), "change_id").alias("value"),
        col("left").isNull().alias("settles"),
        posexplode(array_compact(array(struct("changed_at"), "left"))).alias(
            "side", "at"
        ),
    ).select(
        *keys, "value", "settles", (col("side") == 1).alias("departs"), "at.changed_at"
    )
    open_ended_value = when(col("settles"), col("value"))
    bounded_count_delta = when(col("settles"), 0).when(col("departs"), -1).otherwise(1)
    points = materialized(
        scan_groups(
            materialized(boundaries),
            keys,
            # Sort versions entering at the same time highest first, so the rest can be pruned.
            [
                "changed_at",
                "departs",
                descending_sort_key(col("value.version")),
                "value",
            ],
            position=ordered.row_number(),
            n_points=ordered.group_sum(lit(1)),
            n_passing=ordered.running_sum(bounded_count_delta),
            settled=ordered.max_before(open_ended_value),
        ).filter(col("settled").isNull() | (col("value") >= col("settled")))
    )
    stop = when(col("departs"), col("position")).otherwise(col("n_points") + 1)
    spans = materialized(
        points.filter(~col("settles"))
        .groupBy(*keys, "value")
        .agg(F.min("position").alias("start"), F.min(stop).alias("stop"))
    )
    max_span_values = max_covering_span_value(
        points.filter(col("n_passing") > 0), spans, keys
    )
    return (
        points.withColumn("settled", greatest("settled", open_ended_value))
        .drop("value")
        .join(max_span_values, [*keys, "position"], "left")
        .withColumn("value", greatest("value", "settled"))
        .select(*keys, "position", "changed_at", "value.version", "value.run_id")
    )


def join_timeline_as_of(requests: DataFrame, timeline: DataFrame) -> DataFrame:
    """As-of join deduplicated registry requests to the timeline, adding a ``served`` struct.

    Requests and timeline entries are unioned and sorted by time. ``served`` holds the payload
    columns of the latest entry at or before each request.
    """
    keys = ["model_name", "stage"]
    entries = timeline.select(
        *keys,
        col("changed_at").alias("requested_at"),
        lit(False).alias("_is_request"),
        col("position").alias("request_id"),
        struct(*timeline.drop(*keys, "changed_at", "position").columns).alias("_entry"),
    )
    merged = scan_groups(
        requests.withColumn("_is_request", lit(True)).unionByName(
            entries, allowMissingColumns=True
        ),
        keys,
        ["requested_at", "_is_request", "request_id"],
        served=ordered.last_before(col("_entry")),
    )
    return merged.filter("_is_request").select(*requests.columns, "served")


def assign_next_versions(
    requests: DataFrame, existing_versions: DataFrame
) -> DataFrame:
    """Assign each model's next version numbers to requested runs that are not yet registered.

    Each model's highest existing version sorts first in its group and every run adds one, so a
    running sum yields the new numbers without a join on the model name.
    """
    pending = requests.join(
        existing_versions.select("run_id").distinct(), "run_id", "left_anti"
    )
    max_versions = existing_versions.groupBy("model_name").agg(
        F.max("version").alias("step")
    )
    increments = pending.withColumn("step", lit(1)).unionByName(
        max_versions, allowMissingColumns=True
    )
    numbered = scan_groups(
        materialized(increments),
        ["model_name"],
        ["created_at", "run_id"],
        version=ordered.running_sum(col("step")),
    )
    description = concat(
        lit(DESCRIPTION_PREFIX), with_four_decimals(col("accuracy_text"))
    )
    return numbered.filter(col("run_id").isNotNull()).select(
        "run_id", *VERSION_KEYS, "created_at", description.alias("description")
    )


def model_summaries(versions: DataFrame) -> DataFrame:
    """Return the latest version per model and stage with model-level timestamps and description."""
    versioned_description = when(
        col("description").isNotNull(), struct("version", "description")
    )
    stage_summaries = versions.groupBy("model_name", "stage").agg(
        F.max("version").alias("latest_version"),
        max_by("run_id", "version").alias("run_id"),
        count("*").alias("n_versions"),
        F.min("created_at").alias("created_at"),
        F.max("updated_at").alias("updated_at"),
        F.max(versioned_description).alias("described"),
    )
    # No skew risk: each window partition has only one row per stage.
    model_window = Window.partitionBy("model_name")
    return stage_summaries.select(
        "model_name",
        "stage",
        "latest_version",
        "run_id",
        "n_versions",
        F.min("created_at").over(model_window).alias("model_created_at"),
        F.max("updated_at").over(model_window).alias("model_updated_at"),
        F.max("described").over(model_window)["description"].alias("description"),
    )


def rank_model_versions(versions: DataFrame, model_name: str) -> DataFrame:
    """Rank one model's versions from highest to lowest, with the rank in ``place``."""
    return scan_groups(
        versions.filter(col("model_name") == model_name),
        ["model_name"],
        [descending_sort_key(col("version"))],
        place=ordered.row_number(),
    )


def latest_version_in_stage(stage: str) -> Column:
    """Return an aggregate for the highest ``version`` in ``stage`` and its ``run_id``."""
    return F.max(when(col("stage") == stage, struct("version", "run_id")))
