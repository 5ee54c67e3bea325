-- The ledger after one load.
-- uses: standing_entries
SELECT run_id, kind, entry_name, entry_value, metric_value, logged_at, n_entries
FROM standing_entries
