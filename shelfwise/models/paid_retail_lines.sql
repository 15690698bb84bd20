-- Retail lines with a barcode, a quantity and a price.
SELECT transaction_id, transaction_datetime::DATE AS day, barcode, quantity::DECIMAL(20, 3) AS quantity, price_retail
FROM receipt_lines
JOIN shop_names ON raw_store = store
WHERE NOT wholesale AND barcode IS NOT NULL AND quantity > 0 AND price_retail > 0
