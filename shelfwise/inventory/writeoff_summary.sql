-- Write-offs by shop, category, supplier and kitchen reason.
-- decimals: amount
SELECT 'store' AS section, store AS member, sum(amount_cost) AS amount, count(*) AS lines
FROM shop_writeoffs
WHERE store IS NOT NULL
GROUP BY store
UNION ALL SELECT 'category', category, sum(amount_cost), count(*) FROM shop_writeoffs GROUP BY category
UNION ALL SELECT 'supplier', supplier, sum(amount_cost), count(*) FROM shop_writeoffs GROUP BY supplier
UNION ALL
SELECT 'kitchen_reason', reason, sum(amount_cost), count(*) FROM writeoff_lines WHERE book = 'kitchen' GROUP BY reason
