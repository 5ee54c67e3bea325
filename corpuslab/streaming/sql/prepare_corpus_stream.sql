-- The corpus summed up per day and class.
-- uses: prepare_corpus
SELECT
    timezone('UTC', published_at)::DATE AS published_day,
    category,
    category_name,
    count(*) AS n_articles,
    coalesce(sum(text_length), 0)::BIGINT AS total_length,
    coalesce(sum(text_word_count), 0)::BIGINT AS total_words
FROM prepare_corpus
JOIN articles USING (article_id, category)
GROUP BY ALL
