-- Every article's cleaned text, with and without digits.
WITH spaced AS (
    SELECT
        article_id,
        regexp_replace(
            lower(coalesce(headline || ' ' || content, '')),
            '[\t-\r\x1c-\x1f\x{85}\p{Z}]+', ' ', 'g'
        ) AS text
    FROM articles
)
SELECT
    article_id,
    trim(regexp_replace(text, '[^a-z0-9 .,!?;:]', '', 'g')) AS clean_text,
    trim(regexp_replace(text, '[^a-z .,!?;:]', '', 'g')) AS clean_no_digits
FROM spaced
