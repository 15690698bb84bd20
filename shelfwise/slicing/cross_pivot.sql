-- Shops by own-production category.
-- decimals: deli, bakery, hot_dog, total
SELECT
    store, sum(if(category = 'Deli', revenue, 0)) AS deli, sum(if(category = 'Bakery', revenue, 0)) AS bakery,
    sum(if(category = 'Hot-Dog', revenue, 0)) AS hot_dog, sum(revenue) AS total,
    100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (), 0) AS share_pct
FROM sales_line_mart
WHERE category IN ('Deli', 'Bakery', 'Hot-Dog')
GROUP BY store
