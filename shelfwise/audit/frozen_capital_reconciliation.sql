-- Dead stock against the stale list, by site and cause.
-- decimals: dead_value, stale_value, gap
WITH compared AS (
    SELECT barcode, store, d.value AS dead, s.value AS stale
    FROM dead_stock_items d
    FULL JOIN (FROM stale_stock_report WHERE idle_days >= 90) s USING (barcode, store)
), explained AS (
    SELECT
        store, coalesce(dead, 0) AS dead, coalesce(stale, 0) AS stale,
        CASE
            WHEN abs(stale - dead) < 0.005 THEN 'agree'
            WHEN dead IS NOT NULL AND stale IS NOT NULL THEN 'valuation'
            WHEN dead IS NOT NULL THEN 'dead_only'
            WHEN store NOT IN (SELECT canon FROM shop_names) THEN 'other_site'
            WHEN sold90 <> 0 THEN 'sold'
            ELSE 'stale_only'
        END AS cause
    FROM compared
    LEFT JOIN stock_position_mart USING (barcode, store)
)
SELECT store, cause, count(*) AS positions, sum(dead) AS dead_value, sum(stale) AS stale_value, sum(stale - dead) AS gap
FROM explained
GROUP BY GROUPING SETS ((store, cause), (cause))
