-- The latest sale of each barcode at each site.
-- decimals: last_price
SELECT barcode, site AS store, transaction_datetime AS last_sale_at, price_retail AS last_price
FROM receipt_lines
JOIN site_names USING (store)
WHERE barcode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY barcode, site ORDER BY transaction_datetime DESC, price_retail DESC) = 1
