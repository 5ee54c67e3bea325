-- The tokens of every article.
-- uses: clean_text
WITH words AS (
    SELECT
        article_id,
        regexp_extract_all(clean_text.clean_text, '[a-z0-9]{2,}') AS runs,
        (SELECT coalesce(list(word), []) FROM stop_words) AS stopped
    FROM clean_text
)
SELECT
    article_id,
    [run FOR run IN runs IF run NOT IN stopped] AS tokens,
    (len(runs) - len(tokens))::INTEGER AS n_stopped
FROM words
