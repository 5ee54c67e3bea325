-- The articles after a trip through CSV: only missing markers change.
-- uses: missing_markers
SELECT
    article_id,
    category,
    CASE WHEN headline NOT IN (FROM missing_markers) THEN headline END AS headline,
    CASE WHEN content NOT IN (FROM missing_markers) THEN content END AS content
FROM articles
