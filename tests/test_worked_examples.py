"""Boundary tests with hand-computed results for small synthetic inputs."""

import math

import pytest

from corpuslab.jobs import discover_jobs
from tests.support import add_table_files, at, collect_rows

SECONDS_PER_HOUR = 3600


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on the given tables and return the selected columns as sorted row tuples."""

    def run_job(job_name, columns, **tables):
        df = discover_jobs()[job_name](
            spark, add_table_files(tmp_path, **tables)
        ).select(*columns.split())
        return [tuple(row.values()) for row in collect_rows(df.orderBy(*df.columns))]

    return run_job


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def make_article_rows(texts):
    return [(i, None, None, 0, text, "") for i, text in enumerate(texts)]


def test_class_report_with_never_predicted_class(run):
    labels = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 0), (2, None)]
    pairs = [(1, article_id, *pair) for article_id, pair in enumerate(labels)]
    columns = "row_name precision_score recall_score f1_score support"
    assert run("class_report", columns, label_pairs=pairs + pairs[:1]) == approx_rows(
        [
            ("0", 2 / 3, 2 / 3, 2 / 3, 3),
            ("1", 1 / 2, 1, 2 / 3, 1),
            ("2", 0, 0, 0, 1),
            ("accuracy", 3 / 5, 3 / 5, 3 / 5, 5),
            ("macro avg", 7 / 18, 5 / 9, 4 / 9, 5),
            ("weighted avg", 1 / 2, 3 / 5, 8 / 15, 5),
        ]
    )


def test_vocabulary_keeps_terms_with_doc_freq_from_two_articles_to_95_percent(run):
    doc_freqs = {"all": 20, "most": 19, "two": 2, "one": 1}
    # Separate the terms with a token unique to each article, so that no longer n-gram is shared.
    texts = [
        " ".join(f"{term} x{i}" for term, n in doc_freqs.items() if i < n)
        for i in range(20)
    ]
    actual = run(
        "fit_vocabulary",
        "term term_index doc_freq idf",
        articles=make_article_rows(texts),
        stop_words=[],
    )
    assert actual == approx_rows(
        [("most", 0, 19, math.log(21 / 20) + 1), ("two", 1, 2, math.log(7) + 1)]
    )


def test_tie_at_vocabulary_size_limit_is_broken_lexicographically(run):
    words = [f"w{i:05d}" for i in range(10_002)]
    articles = make_article_rows([*words, *words, words[-1]])
    actual = run("fit_vocabulary", "term_index term", articles=articles, stop_words=[])
    assert actual == list(enumerate([*words[:9_999], words[-1]]))


def test_tfidf_weights(run):
    articles = make_article_rows(["Cat, the cat & dog", "dog", "cat", "dog bird"])
    cat_weight = 2 * (math.log(5 / 3) + 1)
    dog_weight = math.log(5 / 4) + 1
    columns = "article_id term term_count weight"
    assert run(
        "tfidf_weights", columns, articles=articles, stop_words=[("the",)]
    ) == approx_rows(
        [
            (0, "cat", 2, cat_weight / math.hypot(cat_weight, dog_weight)),
            (0, "dog", 1, dog_weight / math.hypot(cat_weight, dog_weight)),
            (1, "dog", 1, 1),
            (2, "cat", 1, 1),
            (3, "dog", 1, 1),
        ]
    )


def test_counter_increase_handles_reset_null_and_hour_boundary(run):
    totals = {
        0: 100,
        10: 130,
        20: None,
        30: 5,
        SECONDS_PER_HOUR: 5,
        SECONDS_PER_HOUR + 10: 12,
    }
    samples = [
        (1, "scorer", "m", "s", "ok", at(seconds), total)
        for seconds, total in totals.items()
    ]
    actual = run(
        "counter_increase",
        "hour_start increase n_resets n_samples",
        metric_samples=samples * 2,
    )
    assert actual == [(at(0), 35, 1, 3), (at(SECONDS_PER_HOUR), 7, 0, 2)]


def test_scrape_gap_must_exceed_one_and_a_half_intervals(run):
    samples = [
        (1, "trainer", "m", "s", "ok", at(t), None) for t in (0, 15, 30.000001, 40, 65)
    ]
    actual = run(
        "scrape_gaps", "gap_start gap_end missed_scrapes", metric_samples=samples
    )
    assert actual == [(at(15), at(30.000001), 1), (at(40), at(65), 2)]


def test_rolling_error_rate_includes_preceding_23_hours(run):
    statuses = [
        (0, "error"),
        (0, "success"),
        (0, "other"),
        (23, "success"),
        (24, "error"),
    ]
    events = [
        (
            i,
            1,
            at(hour * SECONDS_PER_HOUR + i),
            at(0),
            "s3_operations_total",
            None,
            status,
            None,
            None,
        )
        for i, (hour, status) in enumerate(statuses)
    ]
    columns = "hour_start n_events error_rate error_rate_24h"
    assert run("error_rates", columns, metric_events=events + events[:1]) == [
        (at(0), 2, 1 / 2, 1 / 2),
        (at(23 * SECONDS_PER_HOUR), 1, 0, 1 / 3),
        (at(24 * SECONDS_PER_HOUR), 1, 1, 1 / 2),
    ]


def test_training_time_histogram_upper_bounds_are_inclusive(run):
    events = [
        (i, 1, at(i), at(i), "model_training_seconds", "forest", None, None, seconds)
        for i, seconds in enumerate([0.005, 2.5, 2.5000001, 11.0, math.nan, None])
    ]
    actual = run(
        "training_time_histogram",
        "upper_bound bucket_count n_readings",
        metric_events=events,
    )
    counts = {bound: count for bound, count, _ in actual}
    assert len(actual) == 15 and {n_readings for *_, n_readings in actual} == {4}
    assert [counts[b] for b in ("0.005", "1.0", "2.5", "5.0", "10.0", "+Inf")] == [
        1,
        1,
        2,
        3,
        3,
        4,
    ]


REGISTRY_TABLES = {
    "model_versions": [("m", 1, 11, "READY", "Production", at(-9), at(-5), None)],
    "registry_changes": [
        (1, at(10), "register", "m", 2, None, 12, None),
        (2, at(20), "transition", "m", 2, "production", None, None),
        (3, at(25), "transition", "m", 2, "Production", None, None),
        (4, at(30), "transition", "m", 2, "Archived", None, None),
        (5, at(30), "delete", "m", 2, None, None, None),
    ],
}


def test_stage_history(run):
    assert run(
        "stage_history",
        "version period_no stage valid_from valid_to",
        **REGISTRY_TABLES,
    ) == [
        (1, 1, "Production", at(-5), None),
        (2, 1, "None", at(10), at(20)),
        (2, 2, "Production", at(20), at(30)),
        (2, 3, "Archived", at(30), at(30)),
    ]


DEEP = "[" * 1200 + "]" * 1200
LONG_NUMBER = "7" * 1200
EXTREME_JSON_MEMBERS = [
    f'"x": {DEEP}',
    f'"x": {LONG_NUMBER}',
    f'"{"k" * 60_000}": 1',
    '"x": ' + '{"features":["]",' * 50_000 + "0" + "]}" * 50_000,
]


def test_log_parsing_ignores_unknown_fields_of_any_size(run):
    fields = '"event": "\\u00e9", "timestamp": "2025-03-01T00:00:01Z", '
    fields += '"file_size": 5, "args_count": 1e2'
    lines = [
        (i, 1, at(0), f"{{{member}, {fields}}}")
        for i, member in enumerate(EXTREME_JSON_MEMBERS)
    ]
    actual = run(
        "ingest_log_lines",
        "line_id event logged_at file_size args_count",
        log_lines=lines,
    )
    assert actual == [(i, "é", at(1), 5, None) for i in range(len(lines))]
