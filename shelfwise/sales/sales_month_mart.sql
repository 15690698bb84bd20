-- Sales by month, shop, barcode and name.
-- decimals: quantity, revenue, profit
SELECT
    mo, store, barcode, product_name, category, supplier, in_matrix, bool_or(kitchen) AS kitchen,
    sum(quantity) AS quantity, sum(revenue) AS revenue, sum(profit) AS profit
FROM sales_line_mart
GROUP BY ALL
