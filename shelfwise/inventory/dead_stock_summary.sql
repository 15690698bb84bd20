-- Dead stock by shop, category and supplier, and in total.
-- decimals: value
SELECT
    CASE 0
        WHEN grouping(store) THEN 'store' WHEN grouping(category) THEN 'category'
        WHEN grouping(supplier) THEN 'supplier' ELSE 'total'
    END AS dimension,
    coalesce(store, category, supplier, 'all') AS member,
    count(*) AS positions, count(DISTINCT barcode) AS barcodes, coalesce(sum(value), 0) AS value
FROM dead_stock_items
GROUP BY GROUPING SETS ((), (store), (category), (supplier))
