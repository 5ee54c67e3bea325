"""Stage-based serving tracks registry changes and tolerates individual model failures."""

import io
import json
from contextlib import redirect_stdout

from pyspark.ml import PipelineModel

from corpuslab.ml.exact_tree import TreeModel
from corpuslab.plans.logs import prediction_mix
from corpuslab.session import BYTES_PER_BATCH
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import SCHEMAS, create_local_dataframe, stream_table
from corpuslab.streaming import serving
from corpuslab.tracking.store import TrackingStore, save_model
from tests.support import add_table_files, arrow_table, at, constant_model

REQUEST_BODY = json.dumps({"features": [1] * 9})


def test_saved_tree_takes_left_branch_when_value_equals_threshold(spark):
    nodes = [(1, 0, 4, 0, "b", 0.1), (2, 1, 2, 3, None, None), (3, 1, 2, 1, None, None)]
    tree = PipelineModel([TreeModel(arrow_table("tree_nodes", nodes), ["a", "b"])])
    loaded_model = PipelineModel.load(save_model(tree, Outputs(spark)))
    vectors = [([9.0, 0.1],), ([0.0, 0.10000000000000002],), ([1.0],), (None,)]
    rows = loaded_model.transform(
        create_local_dataframe(spark, vectors, "features array<double>")
    ).collect()
    assert [row.predicted_label for row in rows] == [3, 1, None, None]


def test_router_tracks_promotions_and_deletions(
    spark, tmp_path, configure, monkeypatch
):
    def make_request(request_id, seconds, stage=None, source=None, body=REQUEST_BODY):
        return request_id, at(seconds), "scorer", source, "news", stage, body

    def serve(*requests):
        input_dir = add_table_files(tmp_path / "in", inference_requests=requests)
        return serving.serve(
            stream_table(spark, input_dir, "inference_requests"), router, outputs
        )

    monkeypatch.setattr(serving, "MODELS_AT_ONCE", 2)
    configure(BYTES_PER_BATCH, 1)
    outputs = Outputs(spark, str(tmp_path / "out"))
    store = TrackingStore(Outputs(spark, str(tmp_path / "store")))
    stages = {1: "Production", 2: "None", 3: "Staging", 4: "Archived"}
    versions = [
        ("news", n, n, "READY", stage, at(0), at(0), None)
        for n, stage in stages.items()
    ]
    store.registry.start_from(
        create_local_dataframe(spark, versions, SCHEMAS["model_versions"])
    )
    for run_id, n_features in {1: 9, 2: 9, 3: 4}.items():
        save_model(constant_model(run_id, n_features), store.artifacts(run_id))
    router = serving.StageRouter(spark, store.registry, store.model_locations)
    assert serve(make_request(1, 5)).collect() == [(1, "ok", 1, 200, 1)]

    changes = [
        (1, at(10), "transition", "news", 2, "production", None, None),
        (2, at(20), "delete", "news", 2, None, None, None),
        (3, at(30), "delete", "news", 1, None, None, None),
    ]
    store.registry.apply(
        create_local_dataframe(spark, changes, SCHEMAS["registry_changes"])
    )
    responses_df = serve(
        *(
            make_request(request_id, seconds)
            for request_id, seconds in enumerate([5, 9, 10, 20, 30], 1)
        ),
        make_request(6, 30, body='{"features": []}'),
        make_request(7, 15, body="{"),
        make_request(8, 15, "STAGING"),
        make_request(9, 15, "Archived"),
        make_request(10, 15, source="s3"),
    )
    assert sorted(responses_df.collect()) == [
        (1, "ok", 1, 200, 1),
        (2, "ok", 1, 200, 1),
        (3, "ok", 2, 200, 2),
        (4, "ok", 1, 200, 1),
        (5, "no_model", None, 500, None),
        (6, "no_model", None, 500, None),
        (7, "invalid_json", 2, 500, None),
        (8, "no_model", 3, 500, None),
        (9, "no_model", 4, 500, None),
        (10, "no_model", None, 500, None),
    ]
    mix_df = prediction_mix(spark, outputs.location).select(
        "model_name", "prediction", "share"
    )
    assert sorted(mix_df.collect()) == [("news", 1, 0.75), ("news", 2, 0.25)]


def test_stream_uses_one_python_worker_per_task(spark, odd_dir, tmp_path, monkeypatch):
    streams = []
    monkeypatch.setattr(serving.runner, "run_stream", lambda df, *_: streams.append(df))
    serving.serve_by_stage_stream(
        spark, odd_dir, str(tmp_path / "store"), str(tmp_path / "out")
    )
    with redirect_stdout(io.StringIO()) as plan:
        streams[0].explain()
    stages = plan.getvalue().split(" Exchange ")
    assert [s.count("ArrowEvalPython") + s.count("MapInArrow") for s in stages] == [
        1,
        1,
    ]
