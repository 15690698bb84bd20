-- Each sales line once for every example slice that it belongs to.
WITH shops AS (
    SELECT store, row_number() OVER (ORDER BY store) AS store_no FROM trading_shops
), categories AS (
    SELECT category, row_number() OVER (ORDER BY sum(revenue) DESC, category) AS category_no
    FROM sales_line_mart
    GROUP BY category
), brands AS (
    SELECT
        category, supplier,
        row_number() OVER (PARTITION BY category ORDER BY sum(revenue) DESC, supplier) AS supplier_no
    FROM sales_line_mart
    GROUP BY category, supplier
), numbered AS (
    SELECT *
    FROM sales_line_mart
    JOIN shops USING (store)
    JOIN categories USING (category)
    JOIN brands USING (category, supplier)
    JOIN (SELECT product_name, abc FROM product_abc) USING (product_name)
)
SELECT *
FROM numbered
JOIN slice_names ON CASE slice
    WHEN 'all' THEN true
    WHEN 'one_store' THEN store_no = 1
    WHEN 'three_stores' THEN store_no <= 3
    WHEN 'month_store' THEN mo = 3 AND store_no = 1
    WHEN 'category_supplier' THEN category_no = 1 AND supplier_no = 1
    WHEN 'stores_categories_month' THEN store_no <= 2 AND category_no <= 2 AND mo = 5
    WHEN 'search' THEN product_name ILIKE '%lager%' AND in_matrix
    WHEN 'class_store' THEN abc = 'A' AND store_no = 3
    WHEN 'wholesale' THEN wholesale
END
