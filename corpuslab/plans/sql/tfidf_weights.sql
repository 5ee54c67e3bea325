-- The TF-IDF matrix of the labelled articles.
-- uses: article_weights
SELECT article_weights.*
FROM article_weights
JOIN articles USING (article_id)
WHERE category BETWEEN 0 AND 3
