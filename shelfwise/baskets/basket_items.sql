-- The barcodes that count as items, with their name, category and receipts.
SELECT
    barcode, min(product_name) AS name, arg_min(category, product_name) AS category,
    count(DISTINCT transaction_id)::HUGEINT AS holders,
    (SELECT count(DISTINCT transaction_id) FROM sales_line_mart)::HUGEINT AS all_receipts
FROM sales_line_mart
WHERE barcode IN (SELECT barcode FROM piece_lines)
GROUP BY barcode
