-- Turns and return on stock under the example slices.
-- decimals: revenue, profit, sales_cost, stock_sum
WITH period AS (
    SELECT count(DISTINCT mo) AS months, count(DISTINCT sale_date) AS days FROM sales_line_mart
), totals AS (
    SELECT
        slice, dimension, member, sum(revenue) AS revenue, sum(profit) AS profit,
        sum(sales_cost) AS sales_cost, sum(held) AS stock_sum
    FROM stock_slice_rows
    WHERE of_efficiency OR dimension = 'total'
    GROUP BY slice, dimension, member
)
SELECT
    totals.*, if(stock_sum > 0, stock_sum / nullif(months, 0), NULL) AS average_stock,
    if(stock_sum > 0, months * sales_cost / stock_sum, NULL) AS period_turns,
    if(period_turns > 0, days / period_turns, NULL) AS shelf_days, profit / average_stock AS gmroi
FROM totals, period
