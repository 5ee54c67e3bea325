"""Small edge-case tables with ties, duplicates, nulls and boundary values.

All data is synthetic, including the intentionally malformed CSV, JSON and log lines.
"""

from __future__ import annotations

import json
import math
import random

from corpuslab.operators import log_records, metrics
from tests.support import at

TEXTS = [
    None,
    "",
    "   ",
    "NA",
    " null",
    "a & b",
    "one",
    "the of the",
    "go go go go",
    "Café au lait, team's co-op 12.5",
    "tab\tno\u00a0break\u2028line\x1cunit\x85next\u3000wide\u200bzero",
    'say "hi", \\ then\r\nnew\rline\n',
    '"',
    "ÀB Ⅰ Ⓐ ß \U0001f680 日本語 e\u0301t\u0301e",
    "  MARKET Rally!  ",
    "market rally; stocks: up?",
    "42 7 1999",
]

_NINE_FEATURES = "1, 2, 3, 4, 5, 6, 7.5, 0.25, 9"
REQUEST_BODIES = [
    None,
    "",
    " ",
    "nope",
    "null",
    "17",
    '"features"',
    '["features"]',
    "{}",
    '{"Features": [1]}',
    '{"data": {"features": [1]}}',
    '{"features": null}',
    '{"features": 5}',
    '{"features": "[1]"}',
    '{"features": {"a": 1, "a": 2}}',
    '{"features": [ ]}',
    '{"features": [1, 2]}',
    '{"features": [{"B": 1, "a": 1}, {"b": 1}]}',
    f'{{"features": [{_NINE_FEATURES}]}}',
    f' {{\n"x": {{"y": 1, "y": 2}},\t"f\\u0065atures" : [{_NINE_FEATURES}]}}\r\n',
    f'{{"features": [], "features": [{_NINE_FEATURES}]}}',
    f'{{"features": [{_NINE_FEATURES}], "features": []}}',
    f'{{"features": [[{_NINE_FEATURES}]]}}',
    f'{{"features": [{_NINE_FEATURES}, 10]}}',
    f'{{"features": [{_NINE_FEATURES},]}}',
    f"{{'features': [{_NINE_FEATURES}]}}",
    *(
        f'{{"features": [{_NINE_FEATURES}]}}{suffix}'
        for suffix in (" x", "]", ",1", "{}", ",0]", "//")
    ),
    *(
        f'{{"features": [{first_value}{_NINE_FEATURES[1:]}]}}'
        for first_value in (
            "1e0",
            "-0",
            "1E+2",
            "1e999",
            "NaN",
            "01",
            "+1",
            "1.",
            '"1"',
            "true",
            "null",
        )
    ),
]

CSV_CONTENTS = [
    "",
    "\ufeff\n\r\n",
    "text,category",
    "text,category\r",
    'text,category\n"open,1\n',
    'text,category\nin"side,1\n',
    'text,category\n"closed"x,1\n',
    "text,category\nlone\rcr,1\n",
    "Text,category\na,1\n",
    "text,target,feature_0\na,1,2\n",
    "target,features_note\n1,2\n",
    '\ufeff\n"category",text,text\r\n1,"a ""b"",\r\n\r\nc\\",z\r\n\r\n2.0, pad \r\n3\r\n0,"NA"',
    'text,category\na,1,extra\nb,7\nc,sport\nd, 1\ne,1.00\n"",0\n""\n,\n',
    "feature_b,target,feature_a,feature_b\n"
    + '1,0,"2",3\n"4,5",1,.5\n1e999,2, 1\n-1.E2,3.0\nnan,1,1d\n',
    "text,category\n" + "same,0\nother,1\n" * 5,
    "text,category\n" + "same,0\nother,1\n" * 2,
]

_FIELD_VALUES = [
    "1",
    "-7",
    "1.0",
    "2e1",
    "1e999",
    "9223372036854775808",
    "true",
    "null",
    "[1]",
]
_FIELD_VALUES += [
    '"1"',
    '"true"',
    '"Infinity"',
    '"[x"',
    '"\\u00e9\\n"',
    '[{"B":1,"a":1},{"b":1}]',
]
_TIMESTAMPS = [
    "2025-03-09T02:30:00Z",
    "2025-03-01T23:59:59.9Z",
    "2025-02-30T00:00:00Z",
    "2025-03-01T24:00:00Z",
    "2025-03-01T00:00:60Z",
    "2025-03-01T00:00:00.1234567Z",
    "2025-03-01 00:00:00Z",
    "2025-03-01T00:00:00",
]
_TIMESTAMP_FIELD = '"timestamp": "2025-03-01T00:00:00Z"'
LOG_LINES = [
    "",
    "42",
    "plain text",
    f'{{"event": "cut", {_TIMESTAMP_FIELD}',
    f'{{"event": "tail", {_TIMESTAMP_FIELD}}} x',
    f'[{{"event": "listed", {_TIMESTAMP_FIELD}}}]',
    f'{{"event": 5, {_TIMESTAMP_FIELD}}}',
    f'{{"Event": "case", {_TIMESTAMP_FIELD}}}',
    f'{{"event": "first", "event": "last", {_TIMESTAMP_FIELD}, "error": "x", "error": 1}}',
    f'{{"event": "Function c\\u0061lled", {_TIMESTAMP_FIELD}, "extra": {{"function": "nested"}}}}',
    *(
        json.dumps({"event": "timed", "timestamp": timestamp})
        for timestamp in _TIMESTAMPS
    ),
    *(
        f'{{"event": "typed", {_TIMESTAMP_FIELD}, "error": {v}, "accuracy": {v}, "file_size": {v}}}'
        for v in _FIELD_VALUES
    ),
]


def _log_line(choice) -> str:
    events = [value for name, value in vars(log_records).items() if name.isupper()]
    record = {
        "event": choice([event for event in events if isinstance(event, str)]),
        "timestamp": at(choice(range(0, 600, 15)) + choice([0, 0, 1e-6])).isoformat()[
            :-6
        ]
        + "Z",
        "level": choice(["info", "error", "error", "ERROR"]),
        "error": choice([None, "a", "A", "é", *"bcdefghijk"]),
        "execution_time": choice([None, "slow", 0, 0.5, 30, 30.5]),
        "memory_used": choice([None, 0, 128]),
        "prediction": choice([None, 0, 3, 2**40]),
        "file_size": choice([None, 5, 2**40]),
        "version": choice(["1", "1", None]),
    }
    string_fields = [
        "function",
        "function_name",
        "model_name",
        "operation",
        "bucket",
        "key",
    ]
    record |= {name: choice(["a", "a", "b", None]) for name in string_fields}
    record |= {
        name: choice([None, 0.5, 1])
        for name in ["confidence", "accuracy", "training_time"]
    }
    return json.dumps(record)


def all_tables() -> dict[str, list[tuple]]:
    """Generate deterministic edge-case rows for every table, keyed by table name."""
    rng = random.Random(7)
    choice = rng.choice

    def add_duplicates_and_shuffle(rows: list[tuple]) -> list[tuple]:
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 20
        return rng.sample(rows, len(rows))

    labels = [0, 0, 0, 1, 1, 2, 3, 3, None, -1, 7]
    models = ["text-classifier"] * 3 + ["other", "Other"]
    stages = ["None", "Staging", "Production", "Archived"]
    raw_stages = [*stages, *stages, None, "PRODUCTION", "staging", " Staging", "Prod"]
    feature_values = [0.0, -0.0, 1.0, 1.0, 2.5, -3.0, 1e6] * 12 + [
        None,
        math.nan,
        math.inf,
    ]
    entry_values = [
        None,
        "nan",
        " 1",
        "1e999",
        "0",
        "0.5",
        "0.5",
        ".99995",
        "1.2345e-1",
        "True",
        "x",
    ]
    entry_names = [
        "accuracy",
        "accuracy",
        "dataset_source",
        "use_text_features",
        "n_classes",
    ]
    hours = [0, 0, 1, 23, 24, 200, 201]
    metric_values = [None, math.nan, -math.inf, 0.005, 0.0051, 1.0, 10.0, 11.0, -1.0]
    lines = LOG_LINES + [_log_line(choice) for _ in range(700)]

    def make_metric_event(event_id: int) -> tuple:
        event_time = choice(hours) * 3600 + choice([-1e-6, 0, 14.999999, 15, 30, 45])
        delay = choice([-5, 0, 1, 200 * 3600, 200 * 3600 + 1e-6])
        family = choice([*metrics.LOG_FORMATS, "unknown"])
        status = choice(["success", "error", "ERROR", None])
        tags = choice(["a", 'q"\n', None]), status, choice(["1", None])
        return (
            event_id,
            choice([1, 2]),
            at(event_time),
            at(event_time + delay),
            family,
            *tags,
            choice(metric_values),
        )

    def make_run_entry(entry_id: int) -> tuple:
        entry = (
            choice(["param", "metric", "metric", "tag"]),
            choice(entry_names),
            choice(entry_values),
        )
        if rng.random() < 0.2:
            entry = "tag", "registered_model_name", choice([*models, "new", None])
        return (
            entry_id,
            choice(range(40)),
            choice(["a", "A", None]),
            *entry,
            at(choice(range(4))),
        )

    def make_registry_change(change_id: int) -> tuple:
        action = choice(["transition"] * 12 + ["register"] * 4 + ["delete", "Delete"])
        details = choice(raw_stages), choice([None, 1, 9]), choice([None, "new"])
        return (
            change_id,
            at(choice(range(40))),
            action,
            choice(models),
            choice(range(1, 13)),
            *details,
        )

    def make_inference_request(request_id: int, body: str | None) -> tuple:
        model = choice([None, "registry", "registry", "s3"]), choice(
            [*models, None, "nobody"]
        )
        request_time = at(choice([*range(-1, 42), 86_400]))
        return (
            request_id,
            request_time,
            choice(["f", "F"]),
            *model,
            choice(raw_stages),
            body,
        )

    return {
        "articles": [
            (
                i,
                choice(["a", "A", None]),
                choice([None, at(-1), at(0)]),
                choice(labels),
                *texts,
            )
            for i, texts in enumerate((text, choice(TEXTS)) for text in TEXTS * 6)
        ],
        "stop_words": [("the",), ("of",), ("AU",), ("don't",)],
        "documents": list(enumerate([*TEXTS, "ΟΔΟΣ İ ﬁn ½ x_y"])),
        "dataset_files": [
            (i, "bucket", "key", at(0), body) for i, body in enumerate(CSV_CONTENTS)
        ],
        "feature_rows": [
            (
                i,
                choice(labels),
                *(choice(feature_values) for _ in range(8)),
                0.1,
                "note",
            )
            for i in range(150)
        ],
        "label_pairs": add_duplicates_and_shuffle(
            [
                (
                    run_id,
                    article_id,
                    choice(labels),
                    choice(labels) if run_id % 4 else 1,
                )
                for run_id in range(9)
                for article_id in rng.sample(range(80, 120), choice([1, 3, 35]))
            ]
        ),
        "inference_requests": add_duplicates_and_shuffle(
            [make_inference_request(*pair) for pair in enumerate(REQUEST_BODIES * 6)]
        ),
        "log_lines": add_duplicates_and_shuffle(
            [(i, choice([1, 1, 2]), at(0), s) for i, s in enumerate(lines)]
        ),
        "metric_events": add_duplicates_and_shuffle(
            [make_metric_event(i) for i in range(600)]
        ),
        "metric_samples": add_duplicates_and_shuffle(
            [
                (1, job, "m", "s", status, at(seconds), choice([None, 0, 5, 5, 9]))
                for job in ["trainer", "scorer", "Trainer"]
                for status in ["success", "error"]
                for seconds in [
                    0,
                    10,
                    25,
                    40.000001,
                    65,
                    87.5,
                    162.5,
                    3600,
                    200 * 3600 + 25,
                ]
            ]
        ),
        "run_entries": add_duplicates_and_shuffle(
            [make_run_entry(i) for i in range(500)]
        ),
        "model_versions": [
            (
                name,
                version,
                choice([None, *range(9)]),
                "READY",
                stage,
                at(-9),
                at(20),
                description,
            )
            for name in sorted(set(models))
            for version, stage in enumerate(
                [*stages, choice(stages), choice(stages)], 1
            )
            for description in [choice([None, f"version {version}"])]
        ],
        "registry_changes": add_duplicates_and_shuffle(
            [make_registry_change(i) for i in range(300)]
        ),
    }
