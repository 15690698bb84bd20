-- The product sheet as written, with status groups.
SELECT
    row_no,
    coalesce(COLUMNS('^(barcode|supplier|product_name|category|decision|cost|profit|coverage|status)$'), '') AS '\0',
    CASE
        WHEN starts_with(trim(product_name, (FROM white_space)), 'TOTAL') THEN NULL
        WHEN contains(status, 'Profitable') THEN 'Profitable'
        WHEN contains(status, 'Delist candidate') THEN 'Delist candidate'
        WHEN contains(status, 'Extend') THEN 'Extend'
        WHEN contains(status, 'New') THEN 'New'
        ELSE 'No data'
    END AS status_group
FROM matrix_sheet
WHERE trim(
    concat(barcode, supplier, product_name, category, decision, cost, profit, coverage, status), (FROM white_space)
) <> ''
