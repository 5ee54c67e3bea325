-- Known tokens and zero vectors per feed.
-- uses: tokenize_articles, article_weights
WITH known AS (
    SELECT article_id, sum(if(contains(term, ' '), 0, term_count)) AS n_known
    FROM article_weights
    GROUP BY article_id
)
SELECT
    feed,
    count(*) AS n_articles,
    sum(len(tokens))::BIGINT AS n_tokens,
    coalesce(sum(n_known), 0)::BIGINT AS known_tokens,
    known_tokens / nullif(n_tokens, 0) AS coverage,
    count(*) FILTER (n_known IS NULL) AS zero_vectors
FROM articles
JOIN tokenize_articles USING (article_id)
LEFT JOIN known USING (article_id)
GROUP BY feed
