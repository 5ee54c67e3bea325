from __future__ import annotations

import io
import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from corpuslab.llm import jobs
from corpuslab.llm.token_files import read_token_files, write_token_files
from corpuslab.llm.tokens import Encoder
from tests.llm.samples import (
    edge_case_documents,
    documents,
    decode_token_ids,
    make_document_rows,
    random_text,
)
from tests.support import collect_rows, read_table_rows

_TEXT_FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\xa0.,!'sAJßÿÀíÝ×Σİ7̌",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "word",
]
_TEXT_STRATEGY = st.lists(
    st.sampled_from(_TEXT_FRAGMENTS) | st.text(max_size=2), max_size=20
).map("".join)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = Encoder(tokenizer_json, 2)

    @settings(max_examples=300, deadline=None, database=None)
    @given(st.lists(_TEXT_STRATEGY, min_size=1, max_size=5))
    def assert_token_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts]).slice(1))
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected

    assert_token_ids_match()


@pytest.mark.parametrize("end_id", [2, 70_000])
def test_multi_file_round_trip_is_ordered_by_doc_id(spark, tmp_path, encode, end_id):
    rows = (
        make_document_rows(random_text(seed, seed % 50) for seed in range(200))[::-1]
        + edge_case_documents()
    )
    docs_df = documents(spark, rows, "start", "ids")
    output_dir = str(tmp_path / "a b")
    manifest_df = write_token_files(
        docs_df, output_dir, jobs.default_tokenizer(), end_id, tokens_per_file=999
    )
    actual = collect_rows(read_token_files(spark, output_dir).orderBy("start"))

    assert manifest_df.count() > 8
    assert sorted(
        repr((row["doc_id"], decode_token_ids(row["ids"]))) for row in actual
    ) == sorted(repr((row[0], [*encode(row[1]), end_id])) for row in rows)
    assert [row["doc_id"] for row in actual] == [
        None,
        None,
        *sorted(r[0] for r in rows if r[0] is not None),
    ]
    assert [row["start"] for row in actual] == [
        0,
        *accumulate(row["n_tokens"] for row in actual[:-1]),
    ]


@pytest.fixture
def written(spark, tmp_path):
    """Write three documents to one token file and return their texts and the file path."""
    texts = [random_text(seed, 30) for seed in range(3)]
    write_token_files(
        documents(spark, make_document_rows(texts)),
        str(tmp_path),
        jobs.default_tokenizer(),
        2,
    )
    (file,) = tmp_path.glob("*.zst")
    return texts, file


def test_standard_zstd_decompressor_reads_token_ids(written, encode):
    texts, file = written
    reader = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(file.read_bytes()))
    assert np.frombuffer(reader.read(), "<u2").tolist() == [
        i for t in texts for i in [*encode(t), 2]
    ]


def test_detects_corruption_only_in_requested_frames(spark, tmp_path, written, encode):
    texts, file = written
    content = bytearray(file.read_bytes())
    # Flip a bit to corrupt the first document's frame.
    content[40] ^= 1
    file.write_bytes(content)
    (tmp_path / "tokens-of-a-lost-attempt.zst").write_bytes(b"cut off")

    (last_row,) = collect_rows(read_token_files(spark, str(tmp_path), [2, 99]))
    assert decode_token_ids(last_row["ids"]) == [*encode(texts[2]), 2]
    with pytest.raises(Exception, match="Frame 0 of"):
        read_token_files(spark, str(tmp_path)).collect()
    file.write_bytes(content[:-3])
    with pytest.raises(Exception, match="seek table"):
        read_token_files(spark, str(tmp_path), [2]).collect()


def test_handles_empty_input_and_rejects_overwrite(spark, tmp_path):
    args = documents(spark, []), str(tmp_path), jobs.default_tokenizer(), 2
    assert write_token_files(*args).count() == 0
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*args)


def test_job_reports_offsets_token_counts_and_checksums(spark, small_dir, encode):
    expected, start = [], 0
    for row in read_table_rows(small_dir, "documents"):
        ids = np.array([*encode(row["text"]), 2], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(jobs.export_token_files(spark, small_dir).collect()) == expected
