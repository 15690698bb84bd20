-- Good sellers without stock.
-- decimals: sold90, network_stock
SELECT
    barcode, store, sold_name AS product_name, category, supplier, sold90, ceil(sold90 / 3)::BIGINT AS month_need,
    count(*) FILTER (stock >= 3) OVER (PARTITION BY barcode) AS donor_stores,
    sum(greatest(stock, 0)) OVER (PARTITION BY barcode) AS network_stock,
    donor_stores > 0 AS elsewhere,
    category NOT IN (FROM non_piece_categories) AND supplier <> 'Orvella Tap' AS piece_goods,
    category = 'Bread' AND supplier <> 'Orvella Tap' AS daily_zero_ok
FROM stock_position_mart
WHERE NOT wholesale
QUALIFY sold90 >= 30 AND stock <= 0
