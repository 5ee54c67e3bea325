-- The TF-IDF vectors of the articles without a class.
-- uses: article_weights
SELECT
    article_id,
    coalesce(list(term_index ORDER BY term_index) FILTER (term IS NOT NULL), []) AS term_indexes,
    coalesce(list(weight ORDER BY term_index) FILTER (term IS NOT NULL), []) AS weights
FROM articles
LEFT JOIN article_weights USING (article_id)
WHERE category IS NULL OR category NOT BETWEEN 0 AND 3
GROUP BY article_id
