-- Current stock and 90 days of sales by barcode and shop.
-- decimals: sold90, stock, stock_positive, unit_cost
WITH sold AS (
    SELECT barcode, canon, sum(quantity) AS sold90, min(product_name) AS sold_name
    FROM receipt_lines
    JOIN shop_names ON raw_store = store
    WHERE transaction_datetime >= (SELECT max(transaction_datetime) - INTERVAL 90 DAY FROM receipt_lines)
    GROUP BY ALL
), held AS (
    SELECT
        barcode, canon, sum(quantity) AS stock, sum(quantity) FILTER (quantity >= 0.001) AS stock_positive,
        max(coalesce(cost_price, 0)) FILTER (quantity >= 0.001) AS unit_cost,
        min(product_name) FILTER (quantity >= 0.001) AS stock_name
    FROM stock_snapshots
    JOIN shop_names ON raw_store = store
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots)
    GROUP BY ALL
)
SELECT
    barcode, canon AS store, canon IN (SELECT canon FROM store_names WHERE wholesale) AS wholesale,
    coalesce(sold90, 0) AS sold90, coalesce(stock, 0) AS stock, coalesce(stock_positive, 0) AS stock_positive,
    unit_cost, stock_name, sold_name,
    coalesce(category, 'Other (not in matrix)') AS category, coalesce(supplier, '(not in matrix)') AS supplier
FROM sold
FULL JOIN held USING (barcode, canon)
LEFT JOIN matrix_labels USING (barcode)
WHERE barcode IS NOT NULL
