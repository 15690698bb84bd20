-- The year's purchase lines, labelled.
-- decimals: quantity, amount, markup
SELECT
    doc_number, month(incoming_datetime)::INT AS mo, site AS store, barcode, product_name,
    p.supplier AS counterparty, coalesce(renamed, p.supplier) AS entity,
    coalesce(m.supplier, brand, '(not in matrix)') AS supplier,
    coalesce(
        nullif(regexp_extract(trim(product_name, (FROM white_space)), '^(Deli|Bakery|Hot-Dog)'), ''),
        m.category,
        'Other (not in matrix)'
    ) AS category,
    quantity, amount_purchase AS amount, amount_retail - amount_purchase AS markup
FROM purchase_lines p
JOIN site_names USING (store)
LEFT JOIN matrix_labels m USING (barcode)
LEFT JOIN counterparty_labels ON incoming_supplier = p.supplier
WHERE year(incoming_datetime) = 2026
