-- Totals and distinct counts by month, category, shop and supplier.
-- decimals: revenue, profit, quantity
SELECT
    dimension, member, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity,
    100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct,
    100 * sum(revenue) / nullif((SELECT sum(revenue) FROM sales_line_mart), 0) AS share_pct,
    count(DISTINCT transaction_id) AS receipts, count(DISTINCT barcode) AS skus,
    count(DISTINCT category) AS categories, count(DISTINCT store) AS stores
FROM dimension_lines
WHERE dimension IN ('month', 'category', 'store', 'supplier')
GROUP BY dimension, member
