-- Shared receipts and lift of categories.
WITH holdings AS (
    SELECT transaction_id, category, count(*) OVER (PARTITION BY category) AS holders
    FROM piece_lines
    WHERE in_matrix
    GROUP BY transaction_id, category
), pairs AS (
    SELECT
        a.category AS category_a, b.category AS category_b, count(*) AS receipts,
        count(*) / a.holders * (SELECT count(DISTINCT transaction_id) FROM holdings) / b.holders AS lift
    FROM holdings a
    JOIN holdings b ON a.transaction_id = b.transaction_id AND a.category < b.category
    GROUP BY a.category, b.category, a.holders, b.holders
)
SELECT *, receipts >= 300 AND row_number() OVER (ORDER BY receipts DESC, category_a, category_b) <= 40 AS published
FROM pairs
