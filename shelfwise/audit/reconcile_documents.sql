-- Matched and one-sided documents per flow.
-- decimals: only_ours_amount, only_ledger_amount, matched_delta
SELECT
    flow,
    count(our_amount + ledger_amount) AS matched,
    count(our_amount) FILTER (ledger_amount IS NULL) AS only_ours,
    count(ledger_amount) FILTER (our_amount IS NULL) AS only_ledger,
    coalesce(sum(our_amount) FILTER (ledger_amount IS NULL), 0) AS only_ours_amount,
    coalesce(sum(ledger_amount) FILTER (our_amount IS NULL), 0) AS only_ledger_amount,
    coalesce(sum(our_amount - ledger_amount), 0) AS matched_delta
FROM (VALUES ('purchase'), ('return')) AS flows(flow)
LEFT JOIN document_amounts USING (flow)
GROUP BY flow
