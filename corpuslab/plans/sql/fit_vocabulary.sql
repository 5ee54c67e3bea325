-- The ten thousand most frequent eligible terms.
-- uses: document_frequencies
SELECT
    term,
    (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index,
    doc_freq,
    total_count,
    ln((SELECT 1 + count(*) FROM articles WHERE category BETWEEN 0 AND 3) / (1 + doc_freq))
    + 1 AS idf
FROM (FROM document_frequencies ORDER BY total_count DESC, term LIMIT 10000)
