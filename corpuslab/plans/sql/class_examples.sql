-- The first article of each class.
-- uses: class_names
SELECT category, name AS category_name, article_id, headline, left(content, 100) || '...' AS preview
FROM articles
JOIN class_names ON code = category
QUALIFY row_number() OVER (PARTITION BY category ORDER BY article_id) = 1
