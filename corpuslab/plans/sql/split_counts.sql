-- Train and test rows per class, by largest remainder.
WITH classes AS (
    SELECT
        category,
        count(*) AS n_rows,
        (sum(count(*)) OVER ())::BIGINT AS total,
        total - (total + 4) // 5 AS training_samples
    FROM articles
    WHERE category BETWEEN 0 AND 3
    GROUP BY category
),
shares AS (
    SELECT
        *,
        n_rows * training_samples // total AS whole,
        row_number() OVER (
            ORDER BY n_rows * training_samples - whole * total DESC, category
        ) AS turn
    FROM classes
)
SELECT
    category,
    n_rows,
    whole + (turn <= training_samples - sum(whole) OVER ())::BIGINT AS n_train,
    n_rows - n_train AS n_test,
    training_samples,
    total - training_samples AS test_samples,
    (count(*) OVER ())::INTEGER AS n_classes
FROM shares
