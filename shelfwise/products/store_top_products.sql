-- Each shop's thirty best-selling names.
-- decimals: revenue, profit, quantity
SELECT
    store, product_name, row_number() OVER (PARTITION BY store ORDER BY sum(revenue) DESC, product_name)::INT AS rank,
    category, supplier, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity
FROM sales_line_mart
GROUP BY store, product_name, category, supplier
QUALIFY rank <= 30
