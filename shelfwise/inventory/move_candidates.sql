-- Every donor of a barcode with every receiver of it.
SELECT
    d.barcode, d.store AS donor, r.store AS receiver, coalesce(d.stock_name, d.barcode) AS product_name,
    d.category, d.supplier,
    round(d.stock_positive)::BIGINT AS donor_stock, round(r.stock_positive)::BIGINT AS receiver_stock,
    round(r.sold90)::BIGINT AS receiver_sold, ceil(r.sold90 / 3)::BIGINT AS month_need,
    least(donor_stock, month_need - receiver_stock) AS move_qty, round(move_qty * d.unit_cost)::BIGINT AS value
FROM stock_position_mart d
JOIN stock_position_mart r ON r.barcode = d.barcode AND r.store <> d.store
WHERE NOT d.wholesale AND d.sold90 = 0 AND d.stock_positive >= 3
    AND NOT r.wholesale AND r.sold90 >= 5 AND r.stock_positive <= 2
    AND move_qty > 0
