-- Four overlapping groups of sales in five sections.
-- decimals: revenue, profit, quantity
WITH grouped AS (
    SELECT 'kitchen' AS focus_group, * FROM sales_line_mart WHERE kitchen
    UNION ALL SELECT 'coffee', * FROM sales_line_mart WHERE category = 'Machine drinks' AND NOT wholesale
    UNION ALL SELECT 'hot_dog', * FROM sales_line_mart WHERE lower(product_name) LIKE '%hot%dog%' AND NOT wholesale
    UNION ALL SELECT 'wholesale', * FROM sales_line_mart WHERE wholesale
), cells AS (
    SELECT
        focus_group,
        coalesce(nullif(concat_ws('_',
            if(grouping(product_name) = 0, 'product', NULL), if(grouping(store) = 0, 'store', NULL),
            if(grouping(mo) = 0, 'month', NULL)
        ), ''), 'total') AS section,
        mo, store, product_name, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity,
        100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct,
        count(DISTINCT transaction_id) AS receipts, count(DISTINCT barcode) AS skus, count(DISTINCT store) AS stores
    FROM grouped
    GROUP BY focus_group, GROUPING SETS ((), (mo), (store), (product_name), (product_name, mo))
)
SELECT * FROM cells
QUALIFY section <> 'product'
    OR row_number() OVER (PARTITION BY focus_group, section ORDER BY revenue DESC, product_name) <= 60
