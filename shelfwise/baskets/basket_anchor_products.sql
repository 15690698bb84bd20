-- Links per product.
WITH leaders AS (SELECT * FROM cross_sell_shortlist ORDER BY receipts DESC, barcode_a, barcode_b LIMIT 20)
SELECT
    barcode, product_name, count(DISTINCT partner) AS links, count(*) FILTER (kind = 'cross') AS cross_links,
    sum(receipts)::BIGINT AS linked_receipts,
    (SELECT coalesce(sum(l.receipts), 0) FROM leaders l WHERE barcode IN (barcode_a, barcode_b))::BIGINT AS hub_strength
FROM link_ends
GROUP BY barcode, product_name
