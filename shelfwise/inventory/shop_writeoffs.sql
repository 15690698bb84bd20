-- The year's lines of the store book, labelled.
SELECT
    canon AS store, product_name, coalesce(category, 'Other (not in matrix)') AS category,
    coalesce(supplier, '(not in matrix)') AS supplier, amount_cost, quantity
FROM writeoff_lines
LEFT JOIN shop_names ON raw_store = sender_store
LEFT JOIN matrix_labels USING (barcode)
WHERE book = 'store' AND year(writeoff_date) = 2026
