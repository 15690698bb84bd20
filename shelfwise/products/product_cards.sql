-- Classes, last change, best shops and dead stock of each name.
-- decimals: revenue, last_revenue, dead_value
WITH latest AS (
    SELECT
        product_name, mo AS last_mo, sum(revenue) AS last_revenue,
        lag(sum(revenue)) OVER (PARTITION BY product_name ORDER BY mo) AS previous
    FROM sales_line_mart
    GROUP BY product_name, mo
    QUALIFY mo = max(mo) OVER (PARTITION BY product_name)
), best AS (
    SELECT product_name, list(store ORDER BY revenue DESC, store)[1:8] AS top_stores
    FROM product_store_cube
    GROUP BY product_name
), frozen AS (
    SELECT product_name, sum(value) AS dead_value, count(DISTINCT store) AS dead_stores
    FROM dead_stock_items
    GROUP BY product_name
)
SELECT
    product_name, revenue, abc, xyz, last_mo, last_revenue,
    if(previous > 0, 100 * (last_revenue - previous) / previous, NULL) AS change_pct,
    top_stores, coalesce(dead_value, 0) AS dead_value, coalesce(dead_stores, 0) AS dead_stores
FROM product_abc
JOIN product_xyz USING (product_name)
JOIN latest USING (product_name)
JOIN best USING (product_name)
LEFT JOIN frozen USING (product_name)
