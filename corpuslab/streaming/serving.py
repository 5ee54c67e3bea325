"""Multi-model serving, with each request's model version resolved as of its request time."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from functools import lru_cache, partial, reduce
from itertools import batched

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when
from pyspark.sql.types import StructType

from corpuslab.ml.classifiers import required_feature_count
from corpuslab.operators import registry, requests
from corpuslab.operators.registry import DEFAULT_MODEL_NAME, VERSION_KEYS
from corpuslab.operators.skew import salted_join
from corpuslab.session import run_concurrently
from corpuslab.sources import storage
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import stream_table
from corpuslab.streaming import runner
from corpuslab.tracking.registry import ModelRegistry
from corpuslab.tracking.scoring_log import monitoring_tables
from corpuslab.tracking.store import TrackingStore

log = logging.getLogger(__name__)

# Maximum number of models cached in memory. Batches that need more are scored in multiple passes.
MODELS_AT_ONCE = 4

_RESPONSE_SCHEMA = """
    request_id bigint, requested_at timestamp, function_name string, model_source string,
    model_name string, stage string, model_version bigint, outcome string, error string,
    body string, body_size bigint, features_count int, status_code int, prediction int,
    confidence double, execution_time double, response string"""


def serve_by_stage_stream(
    spark: SparkSession,
    data_dir: str,
    store: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Serve each incoming request once, using the version resolved from its model name and stage.

    Versions and model artifacts come from the tracking store at ``store``; promotions and deletions
    take effect while the stream runs. Requests for a non-registry source use the feature model at
    the path ``model``. Writes the ``responses`` and ``errors`` tables.
    """
    tracking_store = TrackingStore(Outputs(spark, store))
    router = StageRouter(
        spark, tracking_store.registry, tracking_store.model_locations, model
    )
    requests_df = stream_table(spark, data_dir, "inference_requests")
    return serve(requests_df, router, Outputs(spark, output))


class StageRouter:
    """Routes requests to model versions through the registry and scores them.

    ``locations`` returns the ``model_name``, ``version`` and artifact ``location`` of each version,
    and is called again whenever the registry changes. Requests for a non-registry source are routed
    to the model at ``other_model``.
    """

    def __init__(
        self,
        spark: SparkSession,
        stored: ModelRegistry,
        locations: Callable[[], DataFrame],
        other_model: str | None = None,
    ) -> None:
        self._stored = stored
        self._locations = locations
        self._other_model = other_model
        self._timeline_at = lru_cache(1)(lambda revision: self._timeline())
        self._model_at = lru_cache(MODELS_AT_ONCE)(
            partial(_try_load_feature_model, spark)
        )

    def _timeline(self) -> DataFrame:
        timeline = storage.materialized(self._stored.timeline())
        joined_df = salted_join(
            timeline, self._locations(), VERSION_KEYS, ["position"], "left"
        )
        return storage.materialized(joined_df)

    def routed(self, validated_df: DataFrame) -> DataFrame:
        """Add ``model_version`` to deduplicated requests, and ``location`` if they need a model."""
        timeline = self._timeline_at(self._stored.revision())
        resolved_df = registry.join_timeline_as_of(
            registry.registry_requests(validated_df), timeline
        )
        is_external = requests.requested_source() != requests.DEFAULT_SOURCE
        location = when(is_external, lit(self._other_model)).otherwise(
            col("served.location")
        )
        routing_cols = {
            "model_name": coalesce("model_name", lit(DEFAULT_MODEL_NAME)),
            "model_version": col("served.version"),
            "location": when(requests.needs_model(), location),
        }
        combined_df = resolved_df.unionByName(
            validated_df.filter(is_external), allowMissingColumns=True
        )
        return combined_df.withColumns(routing_cols).drop("served")

    def answers(self, routed_df: DataFrame) -> Iterator[DataFrame]:
        """Yield responses in chunks that each use at most ``MODELS_AT_ONCE`` models."""
        yield requests.unanswered(routed_df.filter(isnull("location")))
        location_rows = (
            routed_df.select("location").dropna().distinct().toLocalIterator()
        )
        for rows in batched(location_rows, MODELS_AT_ONCE):
            yield reduce(
                DataFrame.unionByName,
                (self._answer(routed_df, r.location) for r in rows),
            )

    def _answer(self, routed_df: DataFrame, location: str) -> DataFrame:
        df = routed_df.filter(col("location") == location)
        model = self._model_at(location)
        return (
            requests.unanswered(df) if model is None else requests.answered(df, model)
        )


def _try_load_feature_model(spark: SparkSession, location: str) -> PipelineModel | None:
    """Load a model, returning None if it is missing or incompatible so serving can continue."""
    if storage.exists(spark, location):
        model = PipelineModel.load(location)
        if (
            len(model.stages) == 1
            and required_feature_count(model) == requests.N_FEATURES
        ):
            return model
    log.error("There is no model of %d features at %s", requests.N_FEATURES, location)
    return None


def serve(requests_df: DataFrame, router: StageRouter, outputs: Outputs) -> DataFrame:
    """Serve each request in a stream once, and return all responses written so far.

    Each request uses the version in its stage as of the request time, however late it arrives.
    Responses are not revised for late-arriving registry changes. Rejected requests, such as those
    with the outcome ``no_model``, are also written to ``errors``. Log lines and metric events are
    appended to the output location, so report jobs can use it as their data directory.
    """
    schema = StructType.fromDDL(_RESPONSE_SCHEMA)

    @runner.cached
    def write_responses(routed_df: DataFrame, batch_id: int) -> None:
        chunks = (chunk.select(*schema.names) for chunk in router.answers(routed_df))
        runner.append_batch(outputs, "responses", next(chunks), batch_id)
        for chunk in chunks:
            outputs.append(runner.batch_partition_path("responses", batch_id), chunk)

    @runner.cached
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Sort by location so that each model's scan can skip the cached blocks of other models.
        write_responses(
            router.routed(batch_df).sortWithinPartitions("location"), batch_id
        )
        responses = outputs.read(
            runner.batch_partition_path("responses", batch_id), schema
        )
        tables = monitoring_tables(responses, instance_id=0)
        tables["errors"] = responses.filter(~requests.is_valid())
        append = partial(runner.append_batch, outputs, number=batch_id)
        run_concurrently(
            outputs.spark, *(partial(append, *table) for table in tables.items())
        )

    # Local deduplication and validation each use a Python worker. With the shuffle between them, a
    # core needs one worker instead of two. This matters because each ends up with its own models.
    runner.run_stream(
        requests.checked(runner.deduplicate_stream(requests_df, "request_id")),
        outputs,
        write_batch,
    )
    return runner.read_all_batches(outputs, "responses", schema).select(
        "request_id", "outcome", "model_version", "status_code", "prediction"
    )
