-- Dead stock with the age of its first delivery.
-- decimals: value
WITH today AS (
    SELECT max(snapshot_date) FROM stock_snapshots
), deliveries AS (
    SELECT barcode, site, incoming_datetime::DATE AS delivered
    FROM purchase_lines
    JOIN site_names USING (store)
    WHERE quantity > 0 AND incoming_datetime::DATE <= (FROM today)
), dated AS (
    SELECT d.barcode, store, value, min(delivered) FILTER (site = store) AS at_shop, min(delivered) AS in_chain
    FROM dead_stock_items d
    LEFT JOIN deliveries USING (barcode)
    GROUP BY ALL
)
SELECT
    barcode, store, value, coalesce(at_shop, in_chain) AS first_delivery,
    CASE WHEN at_shop IS NOT NULL THEN 'shop' WHEN in_chain IS NOT NULL THEN 'chain' ELSE 'none' END AS basis,
    ((FROM today) - first_delivery)::INT AS age_days,
    coalesce((FROM today) - first_delivery < 90, false) AS fresh
FROM dated
