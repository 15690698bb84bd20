-- Frequent pairs with lift, confidences and kind.
WITH named AS (
    SELECT *, regexp_extract_all(lower(name), '[0-9a-z\p{Cyrillic}]+')[1:2] AS words FROM basket_items
)
SELECT
    barcode_a, barcode_b, a.name AS name_a, b.name AS name_b, a.category AS category_a, b.category AS category_b,
    receipts, receipts * a.all_receipts / (a.holders * b.holders) AS lift,
    100 * receipts / a.holders AS confidence_ab, 100 * receipts / b.holders AS confidence_ba,
    CASE
        WHEN 1000 * receipts * a.all_receipts < 995 * a.holders * b.holders
            AND category_a = category_b AND category_a <> 'Other (not in matrix)' THEN 'subs'
        WHEN 1000 * receipts * a.all_receipts < 1995 * a.holders * b.holders THEN 'none'
        WHEN len(a.words) = 2 AND a.words = b.words THEN 'variant'
        WHEN 'Other (not in matrix)' IN (category_a, category_b) THEN 'nomatrix'
        WHEN category_a <> category_b THEN 'cross'
        ELSE 'same'
    END AS kind
FROM shared_receipts
JOIN named a ON a.barcode = barcode_a
JOIN named b ON b.barcode = barcode_b
WHERE receipts >= 30
