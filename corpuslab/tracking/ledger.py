"""Persistent storage for the run ledger."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from corpuslab.operators import runs
from corpuslab.sources.keyed_table import KeyedTable
from corpuslab.sources.outputs import Outputs
from corpuslab.sources.tables import SCHEMAS, create_local_dataframe
from corpuslab.tracking.ids import new_id
from corpuslab.tracking.journal import Journal

_LEDGER_SCHEMA = """
    run_id bigint, kind string, entry_name string, entry_value string, metric_value double,
    logged_at timestamp, n_entries bigint"""

# The values logged by one run, as {kind: {name: value}}.
RunRecord = Mapping[str, Mapping[str, object]]


class RunLedger:
    """The current value per run, kind and name, backed by a journal of entries.

    A merge appends its entries to the journal and rebuilds the affected rows from it. Merges are
    therefore idempotent, order-independent and safe to retry after a failure.
    """

    def __init__(self, folder: Outputs) -> None:
        self._folder = folder
        self._journal = Journal(folder, "run_entries", "entry_id", runs.LEDGER_KEYS)
        self._current = KeyedTable(
            folder.folder("current"), _LEDGER_SCHEMA, runs.LEDGER_KEYS
        )

    def current(self) -> DataFrame:
        """Return the current state of the ledger."""
        return self._current.read()

    def merge(self, entries: DataFrame) -> None:
        """Merge a batch of entries. Invalid entries do not affect the ledger."""
        self._current.upsert(runs.build_ledger_rows(self._journal.add(entries)))

    def log(self, experiment: str, records: Mapping[int, RunRecord]) -> DataFrame:
        """Log complete records for new runs, keyed by run ID, and return their entries."""
        values = [
            (run_id, experiment, kind, name, str(value))
            for run_id, record in records.items()
            for kind, values_by_name in record.items()
            for name, value in values_by_name.items()
        ]
        now = datetime.now(UTC)
        rows = [
            (entry_id, *value, now) for entry_id, value in enumerate(values, new_id())
        ]
        entries = create_local_dataframe(
            self._folder.spark, rows, SCHEMAS["run_entries"]
        ).coalesce(1)
        self._journal.append(entries)
        self._current.upsert(runs.build_ledger_rows(entries))
        return entries
