-- The example slices by month, category, shop and product.
-- decimals: revenue, profit, quantity
SELECT
    slice, dimension, member, sum(revenue) AS revenue, coalesce(sum(profit), 0) AS profit, sum(quantity) AS quantity,
    count(DISTINCT transaction_id) AS receipts,
    100 * sum(revenue) / nullif(sum(sum(revenue)) OVER (PARTITION BY slice, dimension), 0) AS share_pct
FROM (
    SELECT
        unnest(['month', 'category', 'store', 'product']) AS dimension,
        unnest([mo::VARCHAR, category, store, product_name]) AS member,
        *
    FROM slice_lines
)
GROUP BY slice, dimension, member
