-- The TF-IDF weights of all articles, labelled or not.
-- uses: term_frequencies, fit_vocabulary
SELECT
    article_id,
    term,
    term_index,
    term_count,
    term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY article_id)) AS weight
FROM term_frequencies
JOIN fit_vocabulary USING (term)
