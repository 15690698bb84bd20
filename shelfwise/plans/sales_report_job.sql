-- The headline of the year's sales.
-- decimals: revenue, profit, quantity, off_matrix_revenue
SELECT
    min(sale_date) AS period_start, max(sale_date) AS period_end, count(DISTINCT sale_date) AS days,
    sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity,
    100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct,
    count(DISTINCT transaction_id) AS receipts, count(DISTINCT barcode) AS skus, count(DISTINCT category) AS categories,
    count(DISTINCT supplier) AS suppliers, count(DISTINCT store) AS stores,
    coalesce(sum(revenue) FILTER (NOT in_matrix), 0) AS off_matrix_revenue
FROM sales_line_mart
