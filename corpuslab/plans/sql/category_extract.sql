-- The sports articles.
SELECT article_id, 'Sports' AS category_name, headline, headline || ' ' || content AS text
FROM articles
WHERE category = 1
