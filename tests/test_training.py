import json
import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel

from corpuslab.operators.runs import RUN_METRICS, RUN_PARAMS
from corpuslab.operators.sampling import CannotSplit
from corpuslab.plans import logs, metrics, sampling, training
from corpuslab.plans.runs import best_runs
from corpuslab.sources.outputs import Outputs
from corpuslab.tracking.store import TrackingStore
from tests.support import (
    add_table_files,
    read_csv_rows,
    read_json_rows,
    run_equivalent_sql,
    read_table_rows,
)


def assert_run_recorded(spark, output_dir, rows, least_accuracy):
    test_rows = [row for row in rows if row.split == "test"]
    accuracy = np.mean([row.predicted_label == row.true_label for row in test_rows])
    assert len(test_rows) == math.ceil(len(rows) / 5) and accuracy >= least_accuracy
    assert all(
        row.correct == (row.predicted_label == row.true_label) for row in test_rows
    )
    assert {(r.predicted_label, r.correct) for r in rows if r.split == "train"} == {
        (None, None)
    }

    store = TrackingStore(Outputs(spark, str(output_dir)))
    (version,) = store.registry.versions().collect()
    assert (version.model_name, version.version, version.stage) == (
        "text-classifier",
        1,
        "None",
    )
    assert (
        version.description == f"Text classification model with accuracy {accuracy:.4f}"
    )
    ledger = {row.entry_name: row for row in store.ledger.current().collect()}
    assert set(ledger) == {*RUN_PARAMS, *RUN_METRICS}
    assert ledger["training_samples"].metric_value == len(rows) - len(test_rows)

    run_dir = output_dir / "runs" / str(version.run_id)
    (model_info,) = read_json_rows(run_dir / "model_info")
    assert (
        model_info["accuracy"] == accuracy
        and model_info["categories"]["3"] == "Sci/Tech"
    )
    assert len(read_csv_rows(run_dir / "prediction_results")) == len(test_rows)
    assert len(read_csv_rows(run_dir / "dataset_sample")) == 100
    assert len(read_csv_rows(run_dir / "full_dataset")) == len(rows)
    report = {
        row["row_name"]: row
        for row in read_json_rows(run_dir / "reports" / "class_report")
    }
    assert report["accuracy"]["f1_score"] == accuracy
    assert len(read_json_rows(run_dir / "reports" / "confusion_matrix")) == 16
    (session,) = logs.training_sessions(spark, str(output_dir)).collect()
    assert (session.outcome, session.accuracy) == ("completed", accuracy)
    exported_metrics = metrics.export_metric_families(spark, str(output_dir)).collect()
    samples = {row.sample_name: row.sample_value for row in exported_metrics}
    assert (samples["model_accuracy"], samples["model_training_seconds_count"]) == (
        accuracy,
        1,
    )
    return PipelineModel.load(model_info["model_path"])


def test_text_model_is_trained_and_recorded(spark, data_dir, tmp_path):
    rows = training.train_text_model(spark, data_dir, str(tmp_path)).collect()
    _, forest = assert_run_recorded(spark, tmp_path, rows, least_accuracy=0.65).stages
    assert forest.nodes["tree"].max() == 199 and forest.nodes["node_id"].max() < 2**21
    split = sampling.stratified_split(spark, data_dir).collect()
    assert {(row.article_id, row.true_label, row.split) for row in rows} == set(
        map(tuple, split)
    )


def test_feature_model_is_trained_and_recorded(spark, data_dir, tmp_path):
    rows = training.train_feature_model(spark, data_dir, str(tmp_path)).collect()
    assert_run_recorded(spark, tmp_path, rows, least_accuracy=0.70)
    usable_counts = Counter(
        run_equivalent_sql(data_dir, "assemble_feature_vectors")["usable"].to_pylist()
    )
    assert usable_counts == {
        True: len(rows),
        False: pq.read_table(tmp_path / "quarantine").num_rows,
    }


def test_held_out_texts_do_not_leak_into_model(spark, small_dir, tmp_path):
    output_dir = str(tmp_path / "store")
    baseline_rows = training.train_text_model(spark, small_dir, output_dir).collect()
    test_ids = {row.article_id for row in baseline_rows if row.split == "test"}
    articles = [
        (
            article | {"content": "changed text"}
            if article["article_id"] in test_ids
            else article
        )
        for article in read_table_rows(small_dir, "articles")
    ]
    changed_dir = add_table_files(
        tmp_path / "changed",
        articles=[article.values() for article in reversed(articles)],
        stop_words=pq.read_table(f"{small_dir}/stop_words.parquet"),
    )
    training.train_text_model(spark, changed_dir, output_dir)

    store = TrackingStore(Outputs(spark, output_dir))
    run_id_by_version = {
        row.version: row.run_id for row in store.registry.versions().collect()
    }
    terms_1, forest_1 = store.model_of_run(run_id_by_version[1]).stages
    terms_2, forest_2 = store.model_of_run(run_id_by_version[2]).stages
    assert terms_1.terms == terms_2.terms
    assert np.array_equal(forest_1.nodes, forest_2.nodes)


def test_insufficient_data_raises_and_registers_no_model(spark, tmp_path):
    data_dir = add_table_files(
        tmp_path / "in", articles=[(1, None, None, 0, "a", "b")], stop_words=[]
    )
    with pytest.raises(CannotSplit, match="class_too_small"):
        training.train_text_model(spark, data_dir, str(tmp_path))
    assert not (tmp_path / "registry").exists()
    assert logs.training_sessions(spark, str(tmp_path)).first().outcome == "failed"


def test_uploaded_files_train_one_model_per_mode(spark, data_dir):
    vectors = run_equivalent_sql(data_dir, "load_feature_dataset")[
        "features"
    ].to_pylist()
    expected = {
        "text": (200, run_equivalent_sql(data_dir, "load_text_dataset").num_rows),
        "features": (100, sum(len(v) == 9 and None not in v for v in vectors)),
    }
    for run in training.train_from_dataset_files(spark, data_dir).collect():
        n_trees, n_rows = expected.pop(run.mode)
        n_test = math.ceil(n_rows / 5)
        assert (
            run[1:5] == (n_trees, n_rows - n_test, n_test, 4) and run.accuracy >= 0.55
        )
    assert not expected


def test_mode_that_cannot_be_split_is_logged_and_skipped(spark, tmp_path):
    features_csv = "target,feature_0\n" + "0,1\n1,2\n" * 9
    text_csv = features_csv.replace("target,", "category,text,")
    files = [(1, "b", "k", None, features_csv), (2, "b", "k", None, text_csv)]
    data_dir = add_table_files(tmp_path / "in", dataset_files=files, stop_words=[])
    runs = training.train_from_dataset_files(spark, data_dir, str(tmp_path)).collect()
    event_counts = Counter(
        json.loads(row["line"])["event"]
        for row in read_table_rows(tmp_path, "log_lines")
    )
    assert [run.mode for run in runs] == ["text"]
    assert (event_counts["Training started"], event_counts["Prediction failed"]) == (
        2,
        1,
    )


def test_invalid_csv_records_are_quarantined_in_run_directory(spark, tmp_path):
    records = "1,0\n2,1.0\n" * 5 + "NA,1\n3,sport\n"
    (tmp_path / "data.csv").write_text("feature_a,target\n" + records)
    (run,) = training.train_from_csv(
        spark, str(tmp_path / "data.csv"), str(tmp_path)
    ).collect()
    assert run[:4] == ("features", 100, 8, 2)
    quarantined = read_csv_rows(next(tmp_path.glob("runs/*/quarantine")))
    assert sorted(row["target"] for row in quarantined) == ["1", "sport"]


def test_training_mode_is_inferred_from_published_dataset_header(
    spark, small_dir, tmp_path
):
    runs = training.train_on_published_datasets(
        spark, small_dir, str(tmp_path), "x"
    ).collect()
    means = run_equivalent_sql(small_dir, "feature_table")["feature_6"].to_numpy()
    sample_counts = {run.mode: run.training_samples + run.test_samples for run in runs}
    assert sample_counts == dict.fromkeys(
        ["text", "features"], np.isfinite(means).sum()
    )
    first_test_set, second_test_set = (
        {(row["row_key"], row["true_label"]) for row in read_csv_rows(predictions_dir)}
        for predictions_dir in tmp_path.glob("runs/*/prediction_results")
    )
    assert (
        first_test_set == second_test_set
        and len(first_test_set) == runs[0].test_samples
    )
    assert [
        row.experiment for row in best_runs(spark, str(tmp_path / "ledger")).collect()
    ] == ["x"]
    (uploads,) = logs.storage_transfers(spark, str(tmp_path / "datasets")).collect()
    published_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("datasets/*/part-*.csv")
    )
    assert (uploads.operation, uploads.n_objects, uploads.total_bytes) == (
        "upload",
        2,
        published_bytes,
    )


def test_model_is_independent_of_csv_file_layout(spark, tmp_path):
    rng = np.random.default_rng(1)
    records = [
        f"{a},{b},{(a + c // 4) % 4}\n" for a, b, c in rng.integers(0, 6, (210, 3))
    ]
    forests = []
    for name, parts in {
        "one": [records],
        "seven": np.split(np.array(records[::-1]), 7),
    }.items():
        (tmp_path / name).mkdir()
        for i, part in enumerate(parts):
            (tmp_path / name / f"{i}.csv").write_text(
                "feature_0,feature_1,target\n" + "".join(part)
            )
        output_dir = str(tmp_path / f"{name}-store")
        training.train_from_csv(
            spark, str(tmp_path / name), output_dir, max_training_rows=150
        )
        store = TrackingStore(Outputs(spark, output_dir))
        forests.append(store.load_model("models:/text-classifier/None").stages[0].nodes)
    assert np.array_equal(*forests)
    log_records = [
        json.loads(row["line"]) for row in read_table_rows(output_dir, "log_lines")
    ]
    assert [
        record["fitted_rows"] for record in log_records if "fitted_rows" in record
    ] == [150]
    assert logs.storage_transfers(spark, output_dir).first().operation == "download"


def test_missing_csv_or_missing_required_columns_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        training.train_from_csv(spark, str(tmp_path / "data.csv"))
    (tmp_path / "data.csv").write_text("text,target\na,1\n")
    with pytest.raises(ValueError, match="needs the columns"):
        training.train_from_csv(spark, str(tmp_path / "data.csv"))


def test_cross_validation_covers_every_labelled_article(spark, data_dir, tmp_path):
    rows = training.cross_validate_text_model(spark, data_dir, str(tmp_path)).collect()
    labelled_ids = run_equivalent_sql(data_dir, "feature_table")[
        "article_id"
    ].to_pylist()
    assert sorted(row.article_id for row in rows) == sorted(labelled_ids)
    accuracies = {
        fold: np.mean(
            [r.true_label == r.predicted_label for r in rows if r.fold == fold]
        )
        for fold in (1, 2, 3)
    }
    report = read_json_rows(tmp_path / "reports" / "fold_accuracy")
    assert min(accuracies.values()) >= 0.6
    assert {row["fold"]: row["accuracy"] for row in report} == accuracies
    assert report[0]["mean_accuracy"] == pytest.approx(
        np.mean(list(accuracies.values()))
    )


def test_tuning_logs_every_trial_and_saves_best_model(spark, data_dir, tmp_path):
    trials = training.tune_feature_model(spark, data_dir, str(tmp_path)).collect()
    best = min(trials, key=lambda t: (-t.accuracy, t.n_estimators, t.max_depth))
    assert len(trials) == 6 and [trial for trial in trials if trial.is_best] == [best]
    assert min(trial.accuracy for trial in trials) >= 0.65 and best.accuracy >= 0.7

    store = TrackingStore(Outputs(spark, str(tmp_path)))
    accuracy_df = store.ledger.current().filter("entry_name = 'accuracy'")
    accuracies = {row.run_id: row.metric_value for row in accuracy_df.collect()}
    (run_dir,) = (tmp_path / "runs").iterdir()
    assert len(accuracies) == 6 and accuracies[int(run_dir.name)] == best.accuracy
    assert (
        store.model_of_run(int(run_dir.name)).stages[0].nodes["tree"].max() + 1
        == best.n_estimators
    )
