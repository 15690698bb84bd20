-- The year's shop lines, labelled by their own barcode.
SELECT
    r.transaction_id,
    r.transaction_datetime::DATE AS sale_date,
    month(r.transaction_datetime)::INT AS mo,
    dayofweek(r.transaction_datetime)::INT + 1 AS dow,
    hour(r.transaction_datetime)::INT AS hr,
    s.canon AS store,
    s.wholesale,
    r.barcode,
    r.product_name,
    prefix,
    coalesce(nullif(prefix, ''), m.category, 'Other (not in matrix)') AS category,
    coalesce(m.supplier, '(not in matrix)') AS supplier,
    m.barcode IS NOT NULL AS listed,
    r.quantity,
    r.quantity::DECIMAL(20, 3) * r.price_retail AS revenue,
    r.quantity::DECIMAL(20, 3) * (r.price_retail - r.price_purchase) AS profit
FROM (
    SELECT *, regexp_extract(trim(product_name, (FROM white_space)), '^(Deli|Bakery|Hot-Dog)') AS prefix
    FROM receipt_lines
) r
JOIN shop_names s ON s.raw_store = r.store
LEFT JOIN matrix_labels m ON m.barcode = r.barcode
WHERE year(r.transaction_datetime) = 2026 AND r.product_name IS NOT NULL
