-- The year's lines of the three flows, as they are reconciled.
WITH lines AS (
    SELECT
        'sale' AS flow, transaction_id AS doc_number, transaction_datetime::DATE AS doc_date, store,
        quantity::DECIMAL(20, 3) * price_retail AS amount
    FROM receipt_lines
    UNION ALL
    SELECT 'purchase', doc_number, incoming_datetime::DATE, store, amount_purchase
    FROM purchase_lines
    JOIN shop_names ON raw_store = store
    UNION ALL
    SELECT 'return', doc_number, doc_date, store, amount_purchase FROM return_lines
)
SELECT *, month(doc_date)::INT AS mo FROM lines WHERE year(doc_date) = 2026
