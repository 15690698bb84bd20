-- Turns and shelf days by category, shop and supplier.
-- decimals: sales_cost, stock_sum
WITH spread AS (
    SELECT
        unnest(['category', 'store', 'supplier']) AS dimension,
        unnest([coalesce(category, 'Other (not in matrix)'), canon, coalesce(supplier, '(not in matrix)')]) AS member,
        sales_cost, (start_cost + end_cost) * 0.5 AS average_stock
    FROM turnover_months
    JOIN shop_names ON raw_store = store
    LEFT JOIN matrix_labels USING (barcode)
    WHERE yr = 2026
), turns AS (
    SELECT
        dimension, member, sum(sales_cost) AS sales_cost, sum(average_stock) AS stock_sum,
        sum(sales_cost) / stock_sum AS monthly_rate,
        monthly_rate * (SELECT count(DISTINCT mo) FROM sales_line_mart) AS period_turns
    FROM spread
    GROUP BY dimension, member
    HAVING stock_sum > 0
)
SELECT
    *, if(period_turns > 0, (SELECT count(DISTINCT sale_date) FROM sales_line_mart) / period_turns, NULL) AS shelf_days
FROM turns
