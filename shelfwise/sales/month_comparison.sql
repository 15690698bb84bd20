-- The latest complete month's revenue against the month before it.
-- decimals: revenue, base_revenue
WITH chosen AS (
    SELECT max(mo) AS latest
    FROM sales_line_mart
    WHERE last_day(sale_date) <= (SELECT max(sale_date) FROM sales_line_mart)
), totals AS (
    SELECT
        dimension, member, latest AS mo, nullif(latest - 1, 0) AS base_mo,
        sum(if(l.mo = latest, revenue, 0)) AS revenue, sum(if(l.mo < latest, revenue, 0)) AS base_revenue
    FROM dimension_lines l
    JOIN chosen ON l.mo IN (latest, latest - 1)
    WHERE dimension IN ('network', 'category', 'store', 'supplier')
    GROUP BY dimension, member, latest
)
SELECT
    *,
    100 * (revenue - base_revenue) / nullif(abs(base_revenue), 0) AS change_pct,
    CASE
        WHEN base_revenue = 0 THEN NULL
        WHEN revenue - base_revenue > 0.02 * abs(base_revenue) THEN 'up'
        WHEN revenue - base_revenue < -0.02 * abs(base_revenue) THEN 'down'
        ELSE 'flat'
    END AS direction
FROM totals
