-- The leading pairs of each kind among the best-selling items.
WITH best_sellers AS (
    SELECT barcode FROM piece_lines WHERE barcode IS NOT NULL
    GROUP BY barcode ORDER BY sum(quantity) DESC, barcode LIMIT 800
), leaders AS (
    SELECT * FROM basket_item_pairs
    WHERE kind <> 'none' AND barcode_a IN (FROM best_sellers) AND barcode_b IN (FROM best_sellers)
    ORDER BY receipts DESC, barcode_a, barcode_b
    LIMIT 4000
)
SELECT
    barcode_a, barcode_b, name_a, name_b, kind,
    row_number() OVER (PARTITION BY kind ORDER BY receipts DESC, barcode_a, barcode_b)::INT AS rank,
    receipts, lift, count(*) OVER (PARTITION BY kind) AS found
FROM leaders
QUALIFY rank <= CASE kind
    WHEN 'cross' THEN 400 WHEN 'same' THEN 150 WHEN 'variant' THEN 100 WHEN 'nomatrix' THEN 60 WHEN 'subs' THEN 120
END
