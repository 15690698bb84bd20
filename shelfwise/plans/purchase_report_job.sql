-- How far purchases match the matrix, the ledger and attributed sales.
-- decimals: amount, matched_amount, ledger_amount, exact_revenue
WITH totals AS (
    SELECT
        count(*) AS lines, coalesce(sum(amount), 0) AS amount,
        count(DISTINCT counterparty) AS counterparties, count(DISTINCT entity) AS entities,
        coalesce(sum(amount) FILTER (supplier IN (SELECT supplier FROM assortment_matrix)), 0) AS matched_amount,
        (SELECT coalesce(sum(amount), 0) FROM control_docs WHERE flow = 'purchase' AND year(doc_date) = 2026) AS booked
    FROM purchase_line_mart
)
SELECT
    * EXCLUDE (booked), 100 * matched_amount / nullif(amount, 0) AS matched_pct,
    booked AS ledger_amount, 100 * (amount - booked) / nullif(booked, 0) AS diff_pct,
    (SELECT coalesce(sum(revenue), 0) FROM sales_by_counterparty) AS attributed_revenue,
    (SELECT coalesce(sum(s.exact_revenue), 0) FROM sales_by_counterparty s) AS exact_revenue
FROM totals
