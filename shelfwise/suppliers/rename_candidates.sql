-- Counterparties that follow one another in time and share barcodes.
WITH lines AS (
    SELECT trim(supplier, (FROM white_space)) AS name, barcode, incoming_datetime::DATE AS delivered
    FROM purchase_lines
    WHERE barcode IS NOT NULL
), firms AS (
    SELECT name, min(delivered) AS began, max(delivered) AS ended, list(DISTINCT barcode) AS barcodes
    FROM lines
    WHERE name <> ''
    GROUP BY name
)
SELECT
    o.name AS old_name, n.name AS new_name, o.ended AS old_last, n.began AS new_first,
    len(list_intersect(o.barcodes, n.barcodes)) AS shared_barcodes,
    100 * shared_barcodes / len(o.barcodes) AS shared_pct,
    CASE (
        SELECT bool_or(rename_confirmed) FROM supplier_directory
        WHERE incoming_supplier = o.name AND renamed_to = n.name
    )
        WHEN true THEN 'confirmed' WHEN false THEN 'rejected' ELSE 'new'
    END AS status
FROM firms o
JOIN firms n ON o.ended < n.began
WHERE shared_barcodes > 0
