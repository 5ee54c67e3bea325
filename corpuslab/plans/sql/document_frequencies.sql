-- The eligible terms of the labelled articles.
-- uses: term_frequencies
WITH corpus AS (SELECT article_id FROM articles WHERE category BETWEEN 0 AND 3)
SELECT term, count(*) AS doc_freq, sum(term_count)::BIGINT AS total_count
FROM term_frequencies
JOIN corpus USING (article_id)
GROUP BY term
HAVING doc_freq BETWEEN 2 AND 0.95 * (SELECT count(*) FROM corpus)
