-- How often each article holds each term.
-- uses: tokenize_articles
WITH lengths AS (SELECT *, unnest([1, 2, 3]) AS n_words FROM tokenize_articles),
occurrences AS (
    SELECT
        article_id,
        unnest([
            array_to_string(tokens[i:i + n_words - 1], ' ')
            FOR i IN range(1, len(tokens) - n_words + 2)
        ]) AS term,
        n_words
    FROM lengths
)
SELECT *, count(*) AS term_count FROM occurrences GROUP BY ALL
