-- Each product in each shop, marking the chain's leading 4500.
-- decimals: revenue, profit, quantity
WITH best AS (SELECT product_name, revenue FROM product_abc ORDER BY revenue DESC, product_name LIMIT 4500)
SELECT
    product_name, store, sum(revenue) AS revenue, coalesce(sum(profit), 0) AS profit, sum(quantity) AS quantity,
    product_name IN (SELECT product_name FROM best) AS published,
    100 * (SELECT sum(revenue) FROM best) / nullif((SELECT sum(revenue) FROM product_abc), 0) AS covered_pct
FROM sales_line_mart
GROUP BY product_name, store
