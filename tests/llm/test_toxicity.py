from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from corpuslab.llm import jobs, toxicity
from corpuslab.llm.toxicity import NgramFeatures, train_toxicity_model
from corpuslab.sources.tables import create_local_dataframe
from tests.llm.samples import (
    edge_case_documents,
    documents,
    make_document_rows,
    random_text,
)
from tests.support import collect_rows, read_table_rows

# Synthetic insults used only in tests.
_INSULTS = ["zorblax", "grümpf", "wuzzock"]


def labels(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id bigint, toxic int")


def text_of(seed: int) -> str:
    """Generate random text that contains an insult when the seed is a multiple of five."""
    insult = "" if seed % 5 else _INSULTS[seed % 3]
    return f"{random_text(seed, seed % 40, 'aeinrst')} {insult} {random_text(-seed, 30, 'aeinrst')}"


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(seed, int(seed % 5 == 0)) for seed in range(600)]
    edge_case_labels = [(None, 1), (1, None), (2, 7), (5, 1), (9001, 0), (9005, 0)]
    docs_df = documents(
        spark,
        make_document_rows(map(text_of, range(600))) + edge_case_documents(),
        "label",
    )
    return train_toxicity_model(docs_df, labels(spark, label_rows + edge_case_labels))


def test_features_are_distinct_character_ngrams(monkeypatch):
    monkeypatch.setattr(toxicity, "_STRETCH_CHARACTERS", 7)
    texts = ["", "a", "Ab", "héllo\nHÉLLO", "漢字 hello", "aaaaaaaaaaaaaaaaaaaa"]
    row_indices, hashes = NgramFeatures((3, 5)).present(pa.array(texts))
    actual = [set(hashes[row_indices == row_index]) for row_index in range(len(texts))]
    padded = [f" {text.lower()} ".replace("\n", " ") for text in texts]
    expected = [
        {t[i : i + n] for n in (3, 5) for i in range(len(t) - n + 1)} for t in padded
    ]
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_detects_insults_in_unseen_texts_and_at_end_of_long_text(spark, model):
    long_text = random_text(7, 100_000, "aeinrst")
    texts = [*map(text_of, range(1000, 1100)), f"{long_text} GRÜMPF", long_text]
    docs_df = documents(spark, make_document_rows(texts))
    toxic_ids = {
        row["doc_id"]
        for row in collect_rows(model.predict(docs_df))
        if row["predicted"]
    }
    assert toxic_ids == set(range(0, 101, 5))
    assert {row["doc_id"] for row in collect_rows(model.without_toxic(docs_df))} == set(
        range(102)
    ) - toxic_ids


def test_predict_handles_edge_cases(spark, model):
    predictions = collect_rows(
        model.predict(documents(spark, edge_case_documents(), "score", "row"))
    )
    assert len(predictions) == len(edge_case_documents())
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in predictions
    )
    (empty_score,) = {row["score"] for row in predictions if not row["text"]}
    assert empty_score < 0.5
    assert model.predict(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("marks", "predicted"), [([], 0), ([(0, 0)], 0), ([(0, 1), (1, 1)], 1)]
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, marks, predicted):
    docs_df = documents(spark, make_document_rows(["one text", "another", None]))
    scored_df = train_toxicity_model(docs_df, labels(spark, marks)).predict(docs_df)
    (row,) = scored_df.select("score", "predicted").distinct().collect()
    assert row.predicted == predicted


def test_max_training_rows_limits_labels_used(spark):
    docs_df = documents(spark, make_document_rows(map(text_of, range(50))))
    label_rows = [(i, 0) for i in range(50)]
    capped_model = train_toxicity_model(
        docs_df, labels(spark, label_rows), max_training_rows=9
    )
    assert capped_model.intercept == pytest.approx(np.log(0.5 / 10))


def test_job_finds_held_out_toxic_documents(spark, data_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    rows = collect_rows(jobs.score_toxicity(spark, data_dir).filter("held_out"))
    pairs = [
        (true_labels[row["doc_id"]], row["predicted"])
        for row in rows
        if row["doc_id"] in true_labels
    ]
    # The sample has too few labels for the model to learn insults in the less common languages.
    assert pairs.count((0, 1)) <= 1 and pairs.count((1, 1)) >= pairs.count((1, 0))
