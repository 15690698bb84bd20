-- The year's ledger rows of the three flows, as they are reconciled.
SELECT
    flow, doc_number, month(doc_date)::INT AS mo, store, if(flow = 'sale', amount_retail, c.amount) AS amount,
    if(flow = 'sale', c.amount, NULL) AS paid, if(flow = 'sale', c.discount, NULL) AS discount
FROM control_docs c
WHERE year(doc_date) = 2026
    AND (flow IN ('sale', 'return') OR (flow = 'purchase' AND store IN (SELECT raw_store FROM shop_names)))
