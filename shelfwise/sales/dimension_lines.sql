-- Each sales line once per dimension, with its member of that dimension.
SELECT
    unnest(['network', 'month', 'category', 'store', 'supplier', 'product']) AS dimension,
    unnest(['all', mo::VARCHAR, category, store, supplier, product_name]) AS member,
    *
FROM sales_line_mart
