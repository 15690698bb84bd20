-- Each purchase line once per dimension, with its member of that dimension.
SELECT
    unnest(['supplier', 'category', 'counterparty', 'entity', 'store', 'product']) AS dimension,
    unnest([supplier, category, counterparty, entity, store, product_name]) AS member,
    *
FROM purchase_line_mart
