-- The year's purchases against sales and their cost.
-- decimals: purchases
WITH totals AS (
    SELECT dimension, member, sum(purchases) AS purchases, sum(revenue) AS revenue, sum(profit) AS profit
    FROM bought_and_sold
    GROUP BY ALL
)
SELECT
    *,
    if(round(revenue, 6) >= 0.01, 100 * purchases / revenue, NULL) AS cover_pct,
    if(round(revenue - profit, 6) >= 0.01, 100 * purchases / (revenue - profit), NULL) AS cost_cover_pct
FROM totals
