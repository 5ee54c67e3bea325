"""Compare the CSV and JSON parsers with Python's on synthetic and deliberately malformed input."""

import csv
import io
import json
import math
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col, transform

from corpuslab.functions import strict_json
from corpuslab.functions.csv_text import MISSING_MARKERS, csv_fields, split_csv_records
from corpuslab.sources.csv_files import read_csv, write_csv
from corpuslab.sources.tables import create_local_dataframe
from tests.support import read_csv_rows, collect_rows


def random_strings(tokens, n, token_limit):
    rng = random.Random(3)
    return [
        "".join(rng.choices(tokens, k=rng.randrange(token_limit))) for _ in range(n)
    ]


def parse_csv_bodies(spark, bodies):
    files_df = create_local_dataframe(
        spark, [(body,) for body in bodies], "body string"
    )
    records = transform(split_csv_records(col("body")), csv_fields)
    return files_df.select(records).toArrow()[0].to_pylist()


def is_well_formed(body):
    transitions = {
        "start": {
            '"': "quoted",
            ",": "start",
            "\n": "start",
            "\r": "return",
            "a": "plain",
        },
        "plain": {",": "start", "\n": "start", "\r": "return", "a": "plain"},
        "quoted": {
            '"': "closed",
            ",": "quoted",
            "\n": "quoted",
            "\r": "quoted",
            "a": "quoted",
        },
        "closed": {'"': "quoted", ",": "start", "\n": "start", "\r": "return"},
        "return": {"\n": "start"},
        None: {},
    }
    state = "start"
    for character in body:
        state = transitions[state].get(character if character in '",\r\n' else "a")
    return state in ("start", "plain", "closed")


def test_csv_column_parser_matches_stdlib(spark):
    bodies = random_strings(
        ["a", " ", "\\", "é", ",", ",", '"', '""', "\n", "\r\n", "\r"], 4000, 9
    )
    for body, actual in zip(bodies, parse_csv_bodies(spark, bodies), strict=True):
        expected = (
            csv.reader(io.StringIO(body, newline="")) if is_well_formed(body) else []
        )
        assert actual == [record for record in expected if record], repr(body)


def test_large_files_and_fields_parse_without_stack_overflow(spark):
    large_file, large_field = parse_csv_bodies(
        spark, ['a,"b"\r\n' * 100_000, '"' + 'x""\n' * 100_000 + '"']
    )
    assert large_file == [["a", "b"]] * 100_000
    assert large_field == [['x"\n' * 100_000]]


def test_csv_round_trip_preserves_text(spark, tmp_path):
    tokens = [*'a ,"\\\n\r\t#\0\ufeff \U0001f680', "\r\n", "NA"]
    texts = [*random_strings(tokens, 3000, 6), "long " * 500_000]
    df = create_local_dataframe(
        spark, [(i, t, t) for i, t in enumerate(texts)], "i int, a string, b string"
    )
    write_csv(df, str(tmp_path / "out"))

    expected = [None if text in MISSING_MARKERS else text for text in texts]
    actual = collect_rows(
        read_csv(spark, str(tmp_path / "out"), df.schema).orderBy("i")
    )
    assert [row["a"] for row in actual] == [row["b"] for row in actual] == expected
    csv.field_size_limit(2**30)
    assert {int(row["i"]): row["b"] for row in read_csv_rows(tmp_path / "out")} == dict(
        enumerate(texts)
    )


def test_write_csv_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        write_csv(spark.range(1), str(tmp_path))


def _reject_json_constant(constant):
    raise ValueError(constant)


def test_json_parser_matches_stdlib(spark):
    tokens = [
        "0",
        "-",
        "1",
        ".5",
        "e3",
        "e999",
        '"',
        "x",
        "true",
        "null",
        "NaN",
        " ",
        "9" * 19,
    ]
    tokens += ["[", "]", "{", "}", ",", ',"k":', "\\", "\t", "Infinity"]
    texts = [
        f'{{"k":{value}}}' for value in random_strings(tokens, 12_000, 5)
    ] + random_strings(tokens, 2000, 4)
    df = create_local_dataframe(spark, [(text,) for text in set(texts)], "text string")
    field = col("fields.k")
    result_df = strict_json.with_json_fields(df, "text", ["k"]).select(
        "text",
        "is_json",
        strict_json.json_string(field),
        strict_json.json_integer(field),
        strict_json.json_number(field),
    )
    for text, is_json, string, integer, number in result_df.collect():
        try:
            parsed = json.loads(text, parse_constant=_reject_json_constant)
        except ValueError:
            assert not is_json, text
            continue
        value = parsed.get("k") if isinstance(parsed, dict) else None
        is_number = type(value) in (int, float) and math.isfinite(value)
        assert is_json, text
        assert string == (value if type(value) is str else None), text
        assert integer == (
            value if type(value) is int and abs(value) < 2**63 else None
        ), text
        assert number == (float(value) if is_number else None), text
