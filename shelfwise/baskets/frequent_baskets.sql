-- Frequent sets of items, grown one item at a time.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT transaction_id, barcode, all_receipts FROM sales_line_mart JOIN basket_items USING (barcode)
), held AS (
    SELECT transaction_id, barcode AS items, barcode AS last_item, 1 AS size, all_receipts FROM holdings
    UNION ALL
    SELECT s.transaction_id, items || '|' || barcode, barcode, size + 1, s.all_receipts
    FROM held s
    JOIN holdings h ON h.transaction_id = s.transaction_id AND barcode > last_item
    QUALIFY count(*) OVER (PARTITION BY items, barcode) >= greatest(30, ceil(s.all_receipts / 5000))
)
SELECT items, size, count(*) AS receipts, 100 * count(*) / all_receipts AS support_pct
FROM held
WHERE size > 1
GROUP BY items, size, all_receipts
