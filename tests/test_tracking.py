"""Tests for the persisted tables: keyed tables, the run ledger and the model registry."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from corpuslab.plans.registry import merge_registry_changes, register_run_versions
from corpuslab.plans.runs import merge_run_ledger
from corpuslab.session import BUCKET_BITS
from corpuslab.sources import keyed_table, storage
from corpuslab.sources.keyed_table import KeyedTable
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import SCHEMAS, create_local_dataframe
from corpuslab.tracking.ledger import RunLedger
from corpuslab.tracking.registry import ModelRegistry, RegistryError
from corpuslab.tracking.store import TrackingStore
from tests.support import (
    add_table_files,
    assert_same_rows,
    at,
    read_json_rows,
    run_equivalent_sql,
)

KEY_VALUE_SCHEMA = "key string, n bigint"


def test_upserts_and_deletes_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMMITS_PER_SNAPSHOT", 2)
    table, expected = (
        KeyedTable(Outputs(spark, str(tmp_path)), KEY_VALUE_SCHEMA, ["key"]),
        {},
    )
    assert table.read().count() == 0
    for change in [
        {"a": 1, None: 2},
        {"a": 0, "b": 3},
        {None: 4},
        {"a": 5, "b": 0},
        {"c": 0},
    ]:
        table.upsert(
            create_local_dataframe(spark, change.items(), KEY_VALUE_SCHEMA),
            remove_if=col("n") == 0,
        )
        expected = {key: n for key, n in (expected | change).items() if n}
        assert dict(table.read().collect()) == expected
    assert any(tmp_path.glob("*-snapshot"))
    assert dict(table.read(before=1).collect()) == {"a": 1, None: 2}


def test_duplicate_and_incomplete_commits_are_ignored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "COMMITS_PER_SNAPSHOT", 2)
    table = KeyedTable(
        Outputs(spark, str(tmp_path)),
        KEY_VALUE_SCHEMA,
        ["key"],
        accumulate={"n": F.sum},
    )
    for commit in (0, 1, 1, 2, 2, 3):
        table.upsert(
            create_local_dataframe(spark, [("a", 10**commit)], KEY_VALUE_SCHEMA),
            commit=commit,
        )
    (tmp_path / "0000000004-changes").mkdir()
    (tmp_path / "0000000004-changes" / "part-0.parquet").write_text(
        "left by a writer that died"
    )
    assert dict(table.read().collect()) == {"a": 1111}


def test_small_upserts_avoid_full_table_rewrite_and_directory_listing(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(keyed_table, "COMMITS_PER_SNAPSHOT", 3)
    table = KeyedTable(
        Outputs(spark, str(tmp_path)), KEY_VALUE_SCHEMA, ["key"], bucket_by=["key"]
    )
    table.upsert(
        create_local_dataframe(
            spark, [(str(i), i) for i in range(1, 20_000)], KEY_VALUE_SCHEMA
        )
    )
    configure(BUCKET_BITS, 6)
    for change in [("1", 0), ("2", -2), ("3", -3), ("2", -4)]:
        table.upsert(
            create_local_dataframe(spark, [change], KEY_VALUE_SCHEMA),
            remove_if=col("n") == 0,
        )
    assert any(tmp_path.glob("*-merged")) and not any(tmp_path.glob("*-snapshot"))

    monkeypatch.delattr(storage, "finished_folders")
    bucket_rows = dict(
        table.read(
            near=create_local_dataframe(
                spark, [(key, 0) for key in "1234"], KEY_VALUE_SCHEMA
            )
        ).collect()
    )
    assert [bucket_rows.get(key) for key in "1234"] == [None, -4, -3, 4] and len(
        bucket_rows
    ) < 6_000
    assert table.read().count() == 19_998


def test_single_key_merge_reads_only_its_bucket(spark, tmp_path):
    def merge_metrics(*runs_and_values):
        rows = [
            (n, run_id, None, "metric", "loss", str(n), at(n))
            for run_id, n in runs_and_values
        ]
        ledger.merge(create_local_dataframe(spark, rows, SCHEMAS["run_entries"]))

    ledger = RunLedger(Outputs(spark, str(tmp_path)))
    merge_metrics(*((run_id, run_id) for run_id in range(100)))
    files = list(tmp_path.glob("run_entries.parquet/*/part-*"))
    unrelated_files = [
        file for file in files if 7 not in pq.read_table(file)["run_id"].to_pylist()
    ]
    assert len(unrelated_files) == len(files) - 1 > 8
    for file in unrelated_files:
        # Corrupt the file so that any attempt to read it fails.
        file.write_text("not Parquet")
    merge_metrics((7, 1000))
    (row,) = ledger.current().filter("run_id = 7").collect()
    assert (row.metric_value, row.n_entries) == (1000, 2)


def test_registry_can_be_seeded_with_existing_versions_after_training_run(
    spark, tmp_path
):
    existing_versions = [
        ("old", v, v, "READY", "None", at(0), at(0), None) for v in (1, 2)
    ]
    data_dir = add_table_files(
        tmp_path / "in", model_versions=existing_versions, registry_changes=[]
    )
    store, conflicting_store = (TrackingStore(Outputs(spark)) for _ in range(2))
    store.registry.register("new", 9)
    with pytest.raises(RegistryError, match="unknown_version"):
        store.registry.transition("old", 2, "Staging")
    merged_df = merge_registry_changes(spark, data_dir, store.folder.location)
    assert sorted(merged_df.select("model_name", "version", "stage").collect()) == [
        ("new", 1, "None"),
        ("old", 1, "None"),
        ("old", 2, "Staging"),
    ]

    conflicting_store.registry.register("old", 9)
    with pytest.raises(RegistryError, match="Version 1 of 'old' is already registered"):
        merge_registry_changes(spark, data_dir, conflicting_store.folder.location)
    assert [row.run_id for row in conflicting_store.registry.versions().collect()] == [
        9
    ]


@pytest.mark.parametrize(
    ("job", "table"),
    [(merge_run_ledger, "run_entries"), (merge_registry_changes, "registry_changes")],
)
def test_merges_are_order_independent_and_idempotent(
    spark, odd_dir, tmp_path, job, table
):
    rows = pq.read_table(f"{odd_dir}/{table}.parquet")
    versions = pq.read_table(f"{odd_dir}/model_versions.parquet")
    first_dir, second_dir = (
        add_table_files(
            tmp_path / str(i), model_versions=versions, **{table: rows.take(indices)}
        )
        for i, indices in enumerate(np.array_split(np.arange(rows.num_rows), 2))
    )
    for batch_dir in (second_dir, first_dir, second_dir):
        merged_df = job(spark, batch_dir, str(tmp_path / "store"))
    assert_same_rows(merged_df, run_equivalent_sql(odd_dir, job.__name__))


def test_ledger_reports_conflicts_and_quarantines_invalid_entries(spark, tmp_path):
    logged = [
        ("param", "1"),
        ("param", "1"),
        ("param", "2"),
        ("metric", "nan"),
        ("tag", None),
    ]
    entries = [
        (i, 1, None, kind, "x", value, at(i)) for i, (kind, value) in enumerate(logged)
    ]
    merge_run_ledger(
        spark, add_table_files(tmp_path, run_entries=entries * 2), str(tmp_path)
    )
    (conflict,) = read_json_rows(tmp_path / "reports" / "param_conflicts")
    assert (conflict["kept_value"], conflict["entry_value"]) == ("1", "2")
    reasons = pq.read_table(tmp_path / "quarantine")["reason"].to_pylist()
    assert sorted(reasons) == ["missing_value", "not_a_number"]


def test_late_registration_replays_rejected_changes(spark):
    registry = ModelRegistry(Outputs(spark))

    def apply_changes(*changes):
        rows = [
            (i, at(i), action, "m", 1, stage, None, None)
            for i, action, stage in changes
        ]
        registry.apply(create_local_dataframe(spark, rows, SCHEMAS["registry_changes"]))
        return dict(registry.rejected_changes().select("change_id", "reason").collect())

    assert apply_changes(
        (2, "transition", "STAGING"), (3, "transition", "Prod"), (4, "rename", None)
    ) == {
        2: "unknown_version",
        3: "unknown_version",
        4: "unknown_action",
    }
    late_actions = {1: "register", 5: "delete", 6: "register", 7: "delete"}
    assert apply_changes(
        *((i, action, None) for i, action in late_actions.items())
    ) == {
        3: "unknown_stage",
        4: "unknown_action",
        6: "already_registered",
        7: "deleted_version",
    }
    assert registry.all_versions().select("stage", "deleted").collect() == [
        ("Staging", True)
    ]


def test_registry_register_transition_resolve_and_delete(spark):
    registry = ModelRegistry(Outputs(spark))
    assert [registry.register("m", run_id) for run_id in (11, 12)] == [1, 2]
    registry.transition("m", 1, "production")
    registry.transition("m", 2, "Production")
    assert registry.resolve("m") == (2, 12)
    registry.delete("m", 2)
    assert registry.resolve("m", "PRODUCTION") == (1, 11)
    assert registry.register("m", 13) == 3
    with pytest.raises(RegistryError, match="deleted_version"):
        registry.transition("m", 2, "Staging")
    with pytest.raises(RegistryError, match="no version in stage"):
        registry.resolve("m", "Staging")


def test_run_registration_is_idempotent(spark, odd_dir, tmp_path):
    registered_df = register_run_versions(spark, odd_dir, str(tmp_path))
    assert (
        registered_df.count() > 0
        and register_run_versions(spark, odd_dir, str(tmp_path)).count() == 0
    )
    stored_df = TrackingStore(Outputs(spark, str(tmp_path))).registry.versions()
    added_df = stored_df.join(registered_df, "run_id", "left_semi").filter(
        "status = 'READY' AND stage = 'None'"
    )
    assert_same_rows(added_df.select(*registered_df.columns), registered_df.toArrow())
