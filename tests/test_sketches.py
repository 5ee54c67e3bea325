"""Tests that approximate results stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from corpuslab.plans import datasets, logs, terms
from tests.support import run_equivalent_sql, read_table_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(values, estimates):
    values, n = np.array(values), len(values)
    for quantile, estimate in estimates.items():
        assert (values < estimate).sum() <= (quantile + 0.001) * n + 1
        assert (values <= estimate).sum() >= (quantile - 0.001) * n - 1
    quantile_values = [values.min(), *estimates.values(), values.max()]
    assert quantile_values == sorted(quantile_values)


def test_approximate_quartiles(spark, folder):
    groups = defaultdict(list)
    for row in run_equivalent_sql(folder, "feature_values").to_pylist():
        if row["value"] is not None:
            groups[row["target"], row["feature"]].append(row["value"])
    for row in datasets.feature_profile_approx(spark, folder).collect():
        values = groups.pop((row.target, row.feature))
        assert row.n_values == len(values)
        assert (row.min_value, row.max_value) == (min(values), max(values))
        assert_percentiles(values, {0.25: row.q25, 0.5: row.q50, 0.75: row.q75})
    assert not groups


def test_approximate_latencies(spark, folder):
    groups = defaultdict(list)
    for record in run_equivalent_sql(folder, "ingest_log_lines").to_pylist():
        if (
            record["event"].startswith("Function execut")
            and record["execution_time"] is not None
        ):
            day = record["logged_at"].date()
            groups[record["called_function"], day].append(record["execution_time"])
    for row in logs.function_latency_approx(spark, folder).collect():
        values = groups.pop((row.called_function, row.log_day))
        assert (row.n_times, row.max_seconds) == (len(values), max(values))
        estimates = {0.5: row.p50_seconds, 0.95: row.p95_seconds, 0.99: row.p99_seconds}
        assert_percentiles(values, estimates)
    assert not groups


@pytest.mark.parametrize("k", [200, 5000])
def test_frequent_terms(spark, folder, k):
    counts = Counter()
    for row in run_equivalent_sql(folder, "term_frequencies").to_pylist():
        counts[row["term"]] += row["term_count"]
    total = counts.total()
    rows = sorted(terms.frequent_terms_approx(spark, folder, k).collect())
    assert [row.place for row in rows] == list(range(1, min(k, len(counts)) + 1))
    assert rows == sorted(rows, key=lambda row: (-row.estimated_count, row.term))
    true_counts = [counts.pop(row.term) for row in rows]
    for row, true_count in zip(rows, true_counts, strict=True):
        assert row.all_occurrences == total
        assert abs(row.estimated_count - true_count) <= 0.00005 * total
    assert max(counts.values(), default=0) <= min(true_counts) + 0.0001 * total


def test_distinct_terms(spark, folder):
    categories = {
        row["article_id"]: row["category"]
        for row in read_table_rows(folder, "articles")
    }
    groups = defaultdict(Counter)
    for row in run_equivalent_sql(folder, "term_frequencies").to_pylist():
        if categories[row["article_id"]] in range(4):
            groups[categories[row["article_id"]], row["n_words"]][row["term"]] += row[
                "term_count"
            ]
    for row in terms.distinct_terms_approx(spark, folder).collect():
        counts = groups.pop((row.category, row.n_words))
        assert row.occurrences == counts.total()
        assert row.distinct_terms == pytest.approx(len(counts), rel=0.05, abs=2)
    assert not groups
