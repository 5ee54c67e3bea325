-- The hundred articles that the most runs get wrong.
-- uses: checked_pairs
WITH missed AS (
    SELECT article_id, count(*) AS n_runs, count(*) FILTER (NOT correct) AS n_wrong
    FROM checked_pairs
    GROUP BY article_id
),
mistakes AS (
    SELECT article_id, predicted_label AS usual_mistake
    FROM checked_pairs
    WHERE NOT correct
    GROUP BY article_id, predicted_label
    QUALIFY row_number() OVER (PARTITION BY article_id ORDER BY count(*) DESC, predicted_label) = 1
)
SELECT
    article_id,
    (row_number() OVER (ORDER BY n_wrong DESC, n_runs, article_id))::INTEGER AS place,
    n_runs,
    n_wrong,
    usual_mistake,
    headline
FROM missed
JOIN mistakes USING (article_id)
LEFT JOIN articles USING (article_id)
QUALIFY place <= 100
