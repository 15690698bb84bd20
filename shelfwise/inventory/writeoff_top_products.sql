-- The twenty-five largest write-offs by product.
-- decimals: amount, quantity
SELECT
    row_number() OVER (ORDER BY sum(amount_cost) DESC NULLS LAST, product_name NULLS LAST, supplier)::INT AS rank,
    product_name, supplier, sum(amount_cost) AS amount, sum(quantity) AS quantity
FROM shop_writeoffs
GROUP BY product_name, supplier
QUALIFY rank <= 25
