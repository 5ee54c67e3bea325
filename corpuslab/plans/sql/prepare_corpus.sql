-- The labelled articles with their nine text features.
WITH texts AS (
    SELECT *, headline || ' ' || content AS text, '[^\t-\r\x1c-\x1f\x{85}\p{Z}]+' AS word
    FROM articles
    WHERE category BETWEEN 0 AND 3
)
SELECT
    article_id,
    category,
    ['World', 'Sports', 'Business', 'Sci/Tech'][category + 1] AS category_name,
    headline,
    content,
    text,
    length(headline)::INTEGER AS headline_length,
    length(content)::INTEGER AS content_length,
    length(text)::INTEGER AS text_length,
    len(regexp_extract_all(headline, word))::INTEGER AS headline_word_count,
    len(regexp_extract_all(content, word))::INTEGER AS content_word_count,
    len(regexp_extract_all(text, word))::INTEGER AS text_word_count,
    CASE
        WHEN text_word_count = 0 THEN 'NaN'::DOUBLE
        ELSE list_avg([length(w) FOR w IN regexp_extract_all(text, word)])
    END AS avg_word_length,
    -- Upper-case letters, Roman numerals, and circled and squared capitals.
    len(regexp_extract_all(
        text,
        '[\p{Lu}\x{2160}-\x{216f}\x{24b6}-\x{24cf}'
        || '\x{1f130}-\x{1f149}\x{1f150}-\x{1f169}\x{1f170}-\x{1f189}]'
    )) / length(text) AS capital_ratio,
    len(regexp_extract_all(text, '[.,!?;:]'))::INTEGER AS punctuation_count
FROM texts
