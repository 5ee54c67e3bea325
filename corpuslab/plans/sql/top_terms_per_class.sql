-- The twenty terms of highest mean weight in each class.
-- uses: tfidf_weights
WITH members AS (
    SELECT article_id, category, count(*) OVER (PARTITION BY category) AS class_size FROM articles
),
means AS (
    SELECT category, term, count(*) AS n_articles, sum(weight) / max(class_size) AS mean_weight
    FROM tfidf_weights
    JOIN members USING (article_id)
    GROUP BY ALL
)
SELECT
    category,
    term,
    (row_number() OVER (
        PARTITION BY category ORDER BY round(mean_weight, 9) DESC, term
    ))::INTEGER AS place,
    n_articles,
    mean_weight
FROM means
QUALIFY place <= 20
