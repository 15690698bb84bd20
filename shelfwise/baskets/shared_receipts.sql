-- The receipts of every two barcodes that ever meet.
WITH holdings AS (SELECT DISTINCT transaction_id, barcode FROM sales_line_mart)
SELECT a.barcode AS barcode_a, b.barcode AS barcode_b, count(*) AS receipts
FROM holdings a
JOIN holdings b ON a.transaction_id = b.transaction_id AND a.barcode < b.barcode
GROUP BY ALL
