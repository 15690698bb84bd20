-- The forty largest sales gaps by site and month.
-- decimals: our_amount, ledger_amount
SELECT
    store, mo,
    row_number() OVER (ORDER BY abs(coalesce(our_amount, 0) - coalesce(ledger_amount, 0)) DESC, store, mo)::INT AS rank,
    our_amount, ledger_amount, 100 * (our_amount - ledger_amount) / nullif(ledger_amount, 0) AS diff_pct
FROM (SELECT store, mo, sum(amount) AS our_amount FROM our_flow_lines WHERE flow = 'sale' GROUP BY ALL) o
FULL JOIN (SELECT store, mo, sum(amount) AS ledger_amount FROM ledger_flow_rows WHERE flow = 'sale' GROUP BY ALL) l
    USING (store, mo)
WHERE mo IN (SELECT mo FROM ledger_flow_rows WHERE flow = 'sale')
    AND (o.mo IS NULL OR l.mo IS NULL OR round(abs(diff_pct), 11) > 0.5)
QUALIFY rank <= 40
