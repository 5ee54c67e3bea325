-- The name of each class code.
SELECT *
FROM (VALUES (0, 'World'), (1, 'Sports'), (2, 'Business'), (3, 'Sci/Tech')) AS t(code, name)
