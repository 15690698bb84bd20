-- Sales, turnover, dead stock, shortages and write-offs, once for each slice and dimension, and a blank total row.
WITH everything AS (
    SELECT store, category, supplier, true AS of_efficiency, revenue, profit FROM sales_line_mart
    UNION ALL BY NAME
    SELECT
        canon AS store, coalesce(category, 'Other (not in matrix)') AS category,
        coalesce(supplier, '(not in matrix)') AS supplier, true AS of_efficiency,
        sales_cost, (start_cost + end_cost) * 0.5 AS held
    FROM turnover_months
    JOIN shop_names ON raw_store = store
    LEFT JOIN matrix_labels USING (barcode)
    WHERE yr = 2026
    UNION ALL BY NAME
    SELECT store, category, supplier, 1 AS dead, value FROM dead_stock_items
    UNION ALL BY NAME
    SELECT store, category, supplier, 1 AS short, lost_revenue FROM lost_sales JOIN shortage_list USING (barcode, store)
    UNION ALL BY NAME
    SELECT store, category, supplier, 1 AS written_off, amount_cost FROM shop_writeoffs WHERE store IS NOT NULL
)
SELECT
    slice, unnest(['total', 'store', 'category', 'supplier']) AS dimension,
    unnest(['all', store, category, supplier]) AS member, everything.*
FROM everything
JOIN stock_slices
    ON (contains(stores, store) AND contains(categories, category) AND contains(suppliers, supplier)) IS NOT FALSE
UNION ALL BY NAME
SELECT slice, 'total' AS dimension, 'all' AS member FROM stock_slices
