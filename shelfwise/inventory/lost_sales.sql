-- A month of each piece-goods shortage in money.
SELECT
    barcode, store, s.product_name, month_need, p.quantity IS NOT NULL AS priced, revenue / quantity AS unit_price,
    coalesce(month_need * revenue / quantity, 0) AS lost_revenue,
    coalesce(month_need * profit / quantity, 0) AS lost_profit
FROM shortage_list s
LEFT JOIN product_abc p ON p.product_name = s.product_name AND p.quantity > 0
WHERE piece_goods
