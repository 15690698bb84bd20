-- The year's returns by month, site, category, brand and counterparty.
-- decimals: amount, retail_amount, quantity
WITH lines AS (
    SELECT
        month(doc_date)::INT AS mo, if(in_keep, canon, r.store) AS store,
        CASE
            WHEN kind IN ('expired', 'warehouse') THEN kind WHEN in_keep THEN 'retail' ELSE 'warehouse'
        END AS site_class,
        coalesce(
            nullif(regexp_extract(trim(product_name, (FROM white_space)), '^(Deli|Bakery|Hot-Dog)'), ''),
            m.category,
            'Other (not in matrix)'
        ) AS category,
        coalesce(m.supplier, brand, '(not in matrix)') AS supplier, r.supplier AS counterparty,
        amount_purchase, amount_retail, quantity
    FROM return_lines r
    LEFT JOIN store_names ON raw_store = r.store
    LEFT JOIN matrix_labels m USING (barcode)
    LEFT JOIN counterparty_labels ON incoming_supplier = r.supplier
    WHERE year(doc_date) = 2026
)
SELECT
    mo, store, site_class, category, supplier, counterparty,
    coalesce(sum(amount_purchase), 0) AS amount, coalesce(sum(amount_retail), 0) AS retail_amount,
    coalesce(sum(quantity), 0) AS quantity, count(*) AS lines,
    EXISTS (
        FROM supplier_directory
        WHERE exchange_ok AND matrix_supplier = supplier AND coalesce(exchange_store, store) = store
    ) AS exchange
FROM lines
GROUP BY mo, store, site_class, category, supplier, counterparty
