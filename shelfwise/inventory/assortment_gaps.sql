-- Widely sold products that a shop lacks.
WITH common AS (
    SELECT product_name, list(store) AS sellers, count(*) AS selling_stores, median(revenue * 2) / 2 AS median_revenue
    FROM product_store_cube
    WHERE revenue > 0
    GROUP BY product_name
    HAVING selling_stores >= 25
)
SELECT
    store, product_name, category, supplier, selling_stores, median_revenue,
    row_number() OVER (PARTITION BY store ORDER BY median_revenue DESC, product_name)::INT AS rank
FROM common
JOIN product_abc USING (product_name)
JOIN trading_shops ON NOT list_contains(sellers, store)
