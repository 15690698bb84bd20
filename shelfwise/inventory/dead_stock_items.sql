-- Stock without recent sales.
-- decimals: quantity, value
SELECT
    barcode, store, stock_name AS product_name, category, supplier,
    stock_positive AS quantity, stock_positive * unit_cost AS value
FROM stock_position_mart
WHERE stock_positive > 0 AND sold90 = 0
