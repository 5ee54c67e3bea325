-- Frequencies and idf of the terms that at least two articles hold.
-- uses: term_frequencies
SELECT
    term,
    count(*) AS doc_freq,
    sum(term_count)::BIGINT AS total_count,
    ln((SELECT 1 + count(*) FROM articles) / (1 + count(*))) + 1 AS idf
FROM term_frequencies
GROUP BY term
HAVING doc_freq >= 2
