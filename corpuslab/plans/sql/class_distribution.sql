-- Articles per category.
-- uses: class_names
SELECT
    category,
    coalesce(name, 'Unknown') AS category_name,
    count(*) AS n_articles,
    count(*) / sum(count(*)) OVER () AS share,
    (row_number() OVER (ORDER BY count(*) DESC, category))::INTEGER AS place
FROM articles
LEFT JOIN class_names ON code = category
WHERE category IS NOT NULL
GROUP BY category, name
