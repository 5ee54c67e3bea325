-- Accuracy per feed and true label.
-- uses: checked_pairs
SELECT
    feed,
    true_label,
    count(*) AS n_pairs,
    count(DISTINCT article_id) AS n_articles,
    count(DISTINCT run_id) AS n_runs,
    avg(correct::INTEGER) AS accuracy
FROM checked_pairs
LEFT JOIN articles USING (article_id)
GROUP BY ALL
