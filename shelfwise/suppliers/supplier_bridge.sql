-- Purchases by counterparty, entity and brand.
-- decimals: amount
SELECT counterparty, entity, supplier, sum(amount) AS amount, count(DISTINCT barcode) AS skus
FROM purchase_line_mart
GROUP BY ALL
