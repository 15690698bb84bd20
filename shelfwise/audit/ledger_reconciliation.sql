-- Lines against the ledger by flow and month.
-- decimals: our_amount, ledger_amount, ledger_paid, discount
WITH ours AS (
    SELECT flow, mo, sum(amount) AS our_amount, count(DISTINCT doc_number) AS our_docs FROM our_flow_lines GROUP BY ALL
), booked AS (
    SELECT
        flow, mo, sum(amount) AS ledger_amount, count(DISTINCT doc_number) AS ledger_docs,
        sum(paid) AS ledger_paid, sum(discount) AS discount
    FROM ledger_flow_rows
    GROUP BY ALL
)
SELECT
    *,
    100 * (coalesce(our_amount, 0) - ledger_amount) / nullif(ledger_amount, 0) AS diff_pct,
    CASE
        WHEN diff_pct IS NULL THEN if(flow = 'sale', 'no ledger', 'n/a')
        WHEN round(abs(diff_pct)::DECIMAL(38, 11), 2) < 0.5 THEN 'ok'
        WHEN round(abs(diff_pct)::DECIMAL(38, 11), 2) < 2 THEN 'warn'
        ELSE 'bad'
    END AS status
FROM ours
FULL JOIN booked USING (flow, mo)
