-- Gross profit over average stock.
-- decimals: profit
WITH stocked AS (
    SELECT dimension, member, profit, stock_sum / (SELECT count(DISTINCT mo) FROM sales_line_mart) AS average_stock
    FROM sales_by_dimension
    LEFT JOIN stock_turnover USING (dimension, member)
    WHERE dimension IN ('store', 'category')
)
SELECT *, profit / average_stock AS gmroi FROM stocked
