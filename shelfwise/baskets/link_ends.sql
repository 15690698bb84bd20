-- Each purchase link, seen from both of its ends.
SELECT
    unnest([barcode_a, barcode_b]) AS barcode, unnest([barcode_b, barcode_a]) AS partner,
    unnest([name_a, name_b]) AS product_name, unnest([category_a, category_b]) AS category, kind, receipts
FROM basket_item_pairs
WHERE kind NOT IN ('none', 'subs')
