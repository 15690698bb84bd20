-- The status of each purchase document.
-- decimals: our_amount, ledger_amount
SELECT
    doc_number, our_amount, ledger_amount,
    CASE
        WHEN ledger_amount IS NULL THEN 'only_ours'
        WHEN our_amount IS NULL THEN 'only_ledger'
        WHEN our_amount = ledger_amount OR abs(our_amount - ledger_amount) < 0.005 * abs(ledger_amount) THEN 'ok'
        WHEN abs(our_amount - ledger_amount) < 0.02 * abs(ledger_amount) THEN 'warn'
        ELSE 'bad'
    END AS status
FROM document_amounts
WHERE flow = 'purchase'
