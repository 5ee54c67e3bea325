-- The accuracy of each run.
-- uses: checked_pairs
SELECT
    run_id,
    count(*) AS n_pairs,
    count(*) FILTER (correct) AS n_correct,
    n_correct / n_pairs AS accuracy
FROM checked_pairs
GROUP BY run_id
