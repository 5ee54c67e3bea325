-- The first hundred articles.
SELECT
    article_id,
    (row_number() OVER (ORDER BY article_id))::INTEGER AS row_no,
    category,
    headline,
    content
FROM articles
QUALIFY row_no <= 100
