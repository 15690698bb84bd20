-- Dead barcodes without a category.
-- decimals: quantity, value
SELECT
    barcode, min(product_name) AS product_name, count(DISTINCT store) AS stores,
    sum(quantity) AS quantity, sum(value) AS value
FROM dead_stock_items
WHERE category = 'Other (not in matrix)'
GROUP BY barcode
