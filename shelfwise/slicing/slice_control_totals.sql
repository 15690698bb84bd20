-- Seven filtered revenues up to the day before the last sale.
-- decimals: revenue
WITH brand AS (
    SELECT supplier FROM sales_line_mart
    WHERE supplier <> '(not in matrix)'
    GROUP BY supplier
    HAVING count(DISTINCT category) > 1
    ORDER BY sum(revenue) DESC, supplier
    LIMIT 1
), main_category AS (
    SELECT category FROM sales_line_mart WHERE supplier = (FROM brand)
    GROUP BY category ORDER BY sum(revenue) DESC, category LIMIT 1
), controls AS (
    SELECT
        unnest([
            'network', 'store', 'supplier', 'category_supplier', 'store_category', 'store_supplier', 'store_month'
        ]) AS control,
        min(store) AS store, (FROM brand) AS supplier, (FROM main_category) AS category,
        max(sale_date) - 1 AS period_end
    FROM sales_line_mart
)
SELECT c.*, coalesce(sum(revenue), 0) AS revenue
FROM controls c
LEFT JOIN sales_line_mart l ON sale_date <= period_end
    AND (NOT contains(control, 'store') OR l.store = c.store)
    AND (NOT contains(control, 'supplier') OR l.supplier = c.supplier)
    AND (NOT contains(control, 'category') OR l.category = c.category)
    AND (NOT contains(control, 'month') OR mo = 3)
GROUP BY ALL
