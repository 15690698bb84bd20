-- Monthly purchases from the lines and, by site, from the ledger.
-- decimals: amount, markup, quantity
SELECT dimension, member, mo, sum(amount) AS amount, sum(markup) AS markup, sum(quantity) AS quantity
FROM dimension_purchases
WHERE dimension NOT IN ('store', 'product')
GROUP BY ALL
UNION ALL
SELECT 'store', site, month(doc_date)::INT, sum(amount), sum(amount_retail - amount), 0
FROM control_docs
JOIN site_names USING (store)
WHERE flow = 'purchase' AND year(doc_date) = 2026
GROUP BY ALL
