-- Ledger discounts carried down to the lines.
-- decimals: revenue, covered_revenue
WITH booked AS (
    SELECT doc_number AS transaction_id, sum(coalesce(discount, 0)) AS given
    FROM control_docs
    WHERE flow = 'sale' AND year(doc_date) = 2026
    GROUP BY doc_number
), wholes AS (
    SELECT transaction_id, sum(revenue) AS whole FROM sales_line_mart GROUP BY transaction_id
), cells AS (
    SELECT
        mo, store, category, sum(revenue) AS revenue, sum(if(given IS NULL, 0, revenue)) AS covered_revenue,
        coalesce(sum(given * (revenue / nullif(whole, 0))), 0) AS discount
    FROM sales_line_mart
    JOIN wholes USING (transaction_id)
    LEFT JOIN booked USING (transaction_id)
    GROUP BY mo, store, category
    UNION ALL
    SELECT NULL, NULL, NULL, 0, 0, coalesce(sum(given), 0)
    FROM booked
    LEFT JOIN wholes USING (transaction_id)
    WHERE coalesce(whole, 0) = 0
)
SELECT *, revenue - discount AS net_revenue, 100 * discount / nullif(covered_revenue, 0) AS discount_pct FROM cells
