-- The six default work lists.
-- decimals: quantity, value
WITH labelled AS (
    SELECT
        s.*, coalesce(category, 'Other (not in matrix)') AS category, store IN (SELECT canon FROM shop_names) AS shop,
        store IN (SELECT canon FROM shop_names) AND idle_days >= 90 AS usual
    FROM stale_stock_report s
    LEFT JOIN matrix_labels USING (barcode)
), top_cell AS (
    SELECT store, category FROM labelled WHERE usual
    GROUP BY store, category ORDER BY sum(value) DESC, store, category LIMIT 1
), top_firm AS (
    SELECT supplier FROM labelled WHERE usual AND supplier <> '(no supplier)'
    GROUP BY supplier ORDER BY sum(value) DESC, supplier LIMIT 1
), listed AS (
    SELECT 'default' AS slice, * FROM labelled WHERE usual
    UNION ALL SELECT 'all_sites', * FROM labelled WHERE idle_days >= 90
    UNION ALL SELECT 'week_goods', * FROM labelled WHERE shop AND idle_days >= 7 AND NOT technical
    UNION ALL SELECT 'store_category', * FROM labelled SEMI JOIN top_cell USING (store, category) WHERE idle_days >= 7
    UNION ALL SELECT 'supplier', * FROM labelled SEMI JOIN top_firm USING (supplier) WHERE usual
    UNION ALL SELECT 'search', * FROM labelled WHERE usual AND product_name ILIKE '%lager%'
)
SELECT
    slice, barcode, store, product_name, category, supplier, quantity, value, idle_days,
    row_number() OVER (PARTITION BY slice ORDER BY value DESC, store, barcode) AS rank
FROM listed
