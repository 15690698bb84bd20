-- Shop by category and shop by supplier, per month and for the year.
-- decimals: revenue, profit, quantity
SELECT
    dimension, member, store, mo,
    sum(revenue) AS revenue, coalesce(sum(profit), 0) AS profit, sum(quantity) AS quantity,
    count(DISTINCT transaction_id) AS receipts, count(DISTINCT barcode) AS skus
FROM dimension_lines
WHERE dimension IN ('category', 'supplier')
GROUP BY dimension, member, store, ROLLUP (mo)
