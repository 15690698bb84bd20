-- Products with their cumulative share of revenue and ABC class.
-- decimals: revenue, profit, quantity
WITH products AS (
    SELECT
        product_name, category, supplier, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity,
        100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct, count(DISTINCT store) AS stores
    FROM sales_line_mart
    GROUP BY ALL
)
SELECT
    *,
    sum(revenue) OVER (ORDER BY revenue DESC) / nullif(sum(revenue) OVER (), 0) AS cum_share,
    CASE WHEN round(cum_share, 13) <= 0.8 THEN 'A' WHEN round(cum_share, 13) <= 0.95 THEN 'B' ELSE 'C' END AS abc
FROM products
