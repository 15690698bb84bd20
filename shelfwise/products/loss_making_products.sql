-- Names with negative profit, and the shops that lose on them.
-- decimals: revenue, profit, quantity
WITH losing AS (SELECT product_name, store FROM sales_line_mart GROUP BY product_name, store HAVING sum(profit) < 0)
SELECT
    p.* EXCLUDE (cum_share, abc),
    (SELECT count(*) FROM losing l WHERE l.product_name = p.product_name) AS losing_stores
FROM product_abc p
WHERE profit < 0
