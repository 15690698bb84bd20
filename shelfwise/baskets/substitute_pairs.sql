-- Pairs of one category that meet far less often than expected.
WITH pairs AS (
    SELECT
        a.barcode AS barcode_a, b.barcode AS barcode_b, a.category, coalesce(s.receipts, 0) AS receipts,
        a.holders * b.holders / a.all_receipts AS expected,
        coalesce(s.receipts, 0) * a.all_receipts / (a.holders * b.holders) AS lift
    FROM basket_items a
    JOIN basket_items b ON a.category = b.category AND a.barcode < b.barcode
    LEFT JOIN shared_receipts s ON s.barcode_a = a.barcode AND s.barcode_b = b.barcode
    WHERE a.category <> 'Other (not in matrix)' AND a.holders * b.holders >= 30 * a.all_receipts
)
SELECT *, row_number() OVER (ORDER BY lift, barcode_a, barcode_b) AS rank FROM pairs WHERE lift < 0.8
