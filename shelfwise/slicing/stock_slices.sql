-- The six example slices of stock, each with the members that it allows; a null list allows all.
WITH shops AS (
    SELECT coalesce(list(store ORDER BY store), []) AS s FROM trading_shops
), categories AS (
    SELECT coalesce(list(member ORDER BY revenue DESC, member), []) AS c
    FROM sales_by_dimension
    WHERE dimension = 'category'
), brands AS (
    SELECT coalesce(list(supplier ORDER BY revenue DESC, supplier), []) AS u
    FROM (SELECT supplier, sum(revenue) AS revenue FROM sales_line_mart, categories WHERE category = c[1] GROUP BY ALL)
)
SELECT
    unnest(['all', 'one_store', 'three_stores', 'category', 'supplier', 'stores_categories']) AS slice,
    unnest([NULL, s[:1], s[:3], NULL, NULL, s[:3]]) AS stores,
    unnest([NULL, NULL, NULL, c[:1], NULL, c[:2]]) AS categories,
    unnest([NULL, NULL, NULL, NULL, u[:1], NULL]) AS suppliers
FROM shops, categories, brands
