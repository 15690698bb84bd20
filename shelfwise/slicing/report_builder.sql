-- The six example reports.
-- decimals: value, total
WITH requested (report, member, heading, amount) AS (
    SELECT 'category_profit', category, mo::TEXT, profit FROM sales_line_mart WHERE mo BETWEEN 3 AND 5
    UNION ALL SELECT 'own_made_units', store, mo::TEXT, quantity FROM sales_line_mart
        WHERE category IN ('Deli', 'Bakery', 'Hot-Dog')
    UNION ALL SELECT 'product_stores', product_name, store, revenue FROM sales_line_mart WHERE mo BETWEEN 7 AND 8
    UNION ALL SELECT 'brand_purchases', supplier, mo::TEXT, amount FROM purchase_line_mart WHERE mo <= 6
    UNION ALL SELECT 'product_units', product_name, mo::TEXT, quantity FROM purchase_line_mart
    UNION ALL SELECT 'site_markup', store, category, markup FROM purchase_line_mart WHERE mo BETWEEN 4 AND 8
), cells AS (
    SELECT
        report, member, heading, coalesce(sum(amount), 0) AS value,
        coalesce(sum(sum(amount)) OVER (PARTITION BY report, member), 0) AS total
    FROM requested
    GROUP BY report, member, heading
)
SELECT
    *, 100 * total / nullif(sum(value) OVER (PARTITION BY report), 0) AS share_pct,
    dense_rank() OVER (PARTITION BY report ORDER BY total DESC, member NULLS LAST)::INT AS rank
FROM cells
