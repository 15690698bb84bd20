-- The cleaned product sheet.
WITH cells AS (
    SELECT
        row_no,
        nullif(trim(COLUMNS('^(barcode|supplier|product_name|category|decision|status)$'), blanks), '') AS '\0',
        trim(
            replace(regexp_replace(COLUMNS('^(cost|profit|coverage)$'), '[ \x{a0}%]', '', 'g'), ',', '.'), blanks
        ) AS '\0'
    FROM (SELECT *, (FROM white_space) AS blanks FROM matrix_sheet)
), firsts AS (
    FROM cells WHERE barcode IS NOT NULL QUALIFY row_no = min(row_no) OVER (PARTITION BY barcode)
)
SELECT
    barcode, supplier, product_name, category, decision,
    try_cast(regexp_extract(COLUMNS('^(cost|profit|coverage)$'), '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$') AS DOUBLE) AS '\0',
    status, count(*) OVER () >= 1500 AS accepted
FROM firsts
