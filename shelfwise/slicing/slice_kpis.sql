-- Headline figures of the example slices.
-- decimals: revenue, profit, quantity
SELECT
    slice, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
    coalesce(sum(quantity), 0) AS quantity,
    100 * coalesce(sum(profit), 0) / nullif(sum(revenue), 0) AS margin_pct,
    count(DISTINCT transaction_id) AS receipts, count(DISTINCT barcode) AS skus,
    if(
        bool_and(wholesale),
        sum(revenue) / count(DISTINCT transaction_id),
        sum(revenue) FILTER (NOT wholesale) / count(DISTINCT transaction_id) FILTER (NOT wholesale)
    ) AS average_receipt,
    CASE bool_and(wholesale) WHEN true THEN 'wholesale' WHEN false THEN 'retail' END AS basis
FROM slice_names
LEFT JOIN slice_lines USING (slice)
GROUP BY slice
