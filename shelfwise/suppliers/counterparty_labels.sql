-- What the directory says of each counterparty.
SELECT incoming_supplier, min(renamed_to) FILTER (rename_confirmed) AS renamed, min(matrix_supplier) AS brand
FROM supplier_directory
GROUP BY incoming_supplier
