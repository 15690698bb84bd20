-- Returns by site class, and in total against the ledger.
-- decimals: amount, retail_amount, quantity, exchange_amount, unmapped_amount, ledger_amount
WITH classes AS (
    SELECT
        coalesce(c.site_class, 'all') AS site_class,
        coalesce(sum(amount), 0) AS amount, coalesce(sum(retail_amount), 0) AS retail_amount,
        coalesce(sum(quantity), 0) AS quantity, coalesce(sum(lines), 0)::BIGINT AS lines,
        coalesce(sum(amount) FILTER (exchange), 0) AS exchange_amount,
        coalesce(sum(amount) FILTER (supplier = '(not in matrix)'), 0) AS unmapped_amount
    FROM returns_cube c
    GROUP BY ROLLUP (c.site_class)
), booked AS (
    SELECT 'all' AS site_class, coalesce(sum(amount), 0) AS ledger_amount FROM ledger_flow_rows WHERE flow = 'return'
)
SELECT *, 100 * (amount - ledger_amount) / nullif(ledger_amount, 0) AS diff_pct
FROM classes
LEFT JOIN booked USING (site_class)
