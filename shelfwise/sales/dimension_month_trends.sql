-- Monthly series with the change against the calendar month before.
-- decimals: revenue, profit, quantity
WITH series AS (
    SELECT
        dimension, member, mo, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity,
        count(DISTINCT transaction_id) AS receipts, count(DISTINCT barcode) AS skus
    FROM dimension_lines
    WHERE dimension IN ('network', 'category', 'store', 'supplier')
    GROUP BY ALL
)
SELECT
    s.*,
    100 * (s.revenue - p.revenue) / abs(p.revenue) AS change_pct,
    CASE
        WHEN s.revenue - p.revenue > 0.02 * abs(p.revenue) THEN 'up'
        WHEN s.revenue - p.revenue < -0.02 * abs(p.revenue) THEN 'down'
        WHEN p.revenue IS NOT NULL THEN 'flat'
    END AS direction,
    s.mo = (SELECT if(max(sale_date) < last_day(max(sale_date)), max(mo), 0) FROM sales_line_mart) AS partial
FROM series s
LEFT JOIN series p ON p.dimension = s.dimension AND p.member = s.member AND p.mo = s.mo - 1 AND p.revenue <> 0
