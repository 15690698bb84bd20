-- Totals by ABC class and by ABC and XYZ class.
-- decimals: revenue, profit
SELECT
    abc, coalesce(x.xyz, 'all') AS xyz, count(*) AS products, sum(revenue) AS revenue, sum(profit) AS profit,
    100 * sum(revenue) / nullif((SELECT sum(revenue) FROM product_abc), 0) AS share_pct
FROM product_abc
JOIN product_xyz x USING (product_name)
GROUP BY abc, ROLLUP (x.xyz)
