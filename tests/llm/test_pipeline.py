from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pytest

import corpus_pipeline
from corpuslab.llm.scratch import ScratchSpace
from tests.llm.samples import (
    edge_case_documents,
    documents,
    replace_random_words,
    decode_token_ids,
    make_document_rows,
    random_text,
)
from tests.support import add_table_files, collect_rows

_BOILERPLATE = random_text(1000, 60)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a corpus in which documents 100-105 are duplicates or contain boilerplate or a synthetic insult."""
    texts = [
        random_text(seed, 80) + " zorblax" * (seed % 4 == 0) for seed in range(100)
    ]
    texts += [
        texts[1],
        replace_random_words(texts[2], 1, 1),
        f"{random_text(102, 70)} zorblax",
    ]
    texts += [
        f"{random_text(103, 90)}<{_BOILERPLATE}",
        f"{_BOILERPLATE}>{random_text(104, 90)}",
        _BOILERPLATE,
    ]
    edge_case_rows = [
        row for row in edge_case_documents() if len(row[1] or "") < 10_000
    ]
    docs_df = documents(
        spark,
        make_document_rows(texts) + edge_case_rows,
        "size",
        "score",
        "row",
        "spans",
        "copies",
    )
    labels_table = pa.table(
        {"doc_id": range(100), "toxic": [int(i % 4 == 0) for i in range(100)]}
    )
    docs_table = docs_df.selectExpr(
        "*", "CAST(length(text) AS bigint) AS n_chars"
    ).toArrow()
    return add_table_files(
        tmp_path_factory.mktemp("planted"), documents=docs_table, labels=labels_table
    )


def test_each_stage_transforms_previous_stage_output(spark, planted, tmp_path, encode):
    docs_df = input_df = spark.read.parquet(f"{planted}/documents.parquet")
    stage_rows = {"input": collect_rows(docs_df)}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, planted).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        assert name == "packing" or docs_df.schema == input_df.schema
        stage_rows[name] = collect_rows(docs_df)
    id_counts = {
        name: Counter(row["doc_id"] for row in rows)
        for name, rows in stage_rows.items()
    }

    assert id_counts["input"] - id_counts["toxicity"] == Counter(
        [*range(0, 100, 4), 102]
    )
    assert id_counts["toxicity"] - id_counts["near_duplicates"] == Counter(
        [100, 101, 9001]
    )
    assert id_counts["near_duplicates"] - id_counts["repeated_passages"] == Counter(
        [105]
    )
    changed_rows = [
        row
        for row in stage_rows["repeated_passages"]
        if row not in stage_rows["near_duplicates"]
    ]
    assert {row["text"] for row in changed_rows} == {
        f"{random_text(103, 90)}<",
        f">{random_text(104, 90)}",
    }
    assert all(row["n_chars"] == len(row["text"]) for row in changed_rows)
    assert set(id_counts["source_mix"][doc_id] for doc_id in range(1, 100, 2)) == {1, 2}
    assert Counter(
        (row["doc_id"], *decode_token_ids(row["ids"])) for row in stage_rows["packing"]
    ) == Counter(
        (row["doc_id"], *encode(row["text"]), 1) for row in stage_rows["source_mix"]
    )
    assert sorted(
        map(repr, collect_rows(corpus_pipeline.run(spark, planted)))
    ) == sorted(map(repr, stage_rows["packing"]))


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, planted, stage):
    assert stage(spark, documents(spark, []), planted).count() == 0


def test_scratch_tables_are_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        file = Path(urlparse(scratch.table(spark.range(3)).inputFiles()[0]).path)
        assert file.exists()
        raise ZeroDivisionError
    assert not file.exists()
