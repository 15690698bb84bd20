-- Both sides' amounts of each document.
SELECT *
FROM (SELECT flow, doc_number, coalesce(sum(amount), 0) AS our_amount FROM our_flow_lines GROUP BY ALL)
FULL JOIN (SELECT flow, doc_number, coalesce(sum(amount), 0) AS ledger_amount FROM ledger_flow_rows GROUP BY ALL)
    USING (flow, doc_number)
