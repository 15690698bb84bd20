-- Site names of the stale list against those of sales.
WITH sites AS (
    SELECT
        store, coalesce(positions, 0) AS positions, days IS NOT NULL AS is_shop,
        trim(
            regexp_replace(translate(lower(nfc_normalize(store)), 'іїiєґ', 'иииег'), '[^a-zа-я0-9]+', ' ', 'g')
        ) AS folded
    FROM (SELECT store, count(*) AS positions FROM idle_stock GROUP BY store)
    FULL JOIN trading_shops USING (store)
), likened AS (
    SELECT *, min(store) FILTER (is_shop) OVER (PARTITION BY folded) AS alike FROM sites
)
SELECT
    store,
    CASE
        WHEN is_shop THEN if(positions > 0, 'ok', 'missing')
        WHEN store IN (SELECT canon FROM store_names WHERE NOT in_keep) THEN 'service'
        ELSE if(alike IS NULL, 'unknown', 'misspelt')
    END AS status,
    if(is_shop OR store IN (SELECT canon FROM store_names WHERE NOT in_keep), NULL, alike) AS suggested,
    positions
FROM likened
