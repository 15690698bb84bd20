-- Size and value of retail receipts.
WITH whole AS (
    SELECT store, transaction_id, sum(revenue) AS total, count(DISTINCT product_name) AS size
    FROM sales_line_mart
    WHERE NOT wholesale
    GROUP BY ALL
), memberships AS (
    SELECT DISTINCT dimension, member, store, transaction_id
    FROM dimension_lines
    WHERE NOT wholesale AND dimension IN ('network', 'store', 'category')
)
SELECT
    dimension, member, count(*) AS receipts, 100 * avg((size = 1)::INT) AS single_pct,
    avg(size) AS average_size, avg(total) AS average_total,
    100 * (avg(total) / nullif((SELECT avg(total) FROM whole), 0) - 1) AS uplift_pct
FROM memberships
JOIN whole USING (store, transaction_id)
GROUP BY dimension, member
