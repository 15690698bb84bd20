-- ABC classes inside each shop and category.
-- decimals: revenue
WITH cells AS (
    SELECT dimension, member, product_name, sum(revenue) AS revenue
    FROM dimension_lines
    WHERE dimension IN ('store', 'category')
    GROUP BY ALL
), shares AS (
    SELECT
        *,
        sum(revenue) OVER (PARTITION BY dimension, member ORDER BY revenue DESC)
            / nullif(sum(revenue) OVER (PARTITION BY dimension, member), 0) AS cum_share
    FROM cells
)
SELECT
    s.*,
    CASE WHEN round(s.cum_share, 13) <= 0.8 THEN 'A' WHEN round(s.cum_share, 13) <= 0.95 THEN 'B' ELSE 'C' END AS abc,
    n.abc AS network_abc
FROM shares s
JOIN product_abc n USING (product_name)
