-- Returns in three scopes of sites, in all and by month, site, category and brand.
-- decimals: amount, retail_amount, quantity, exchange_amount
WITH members AS (
    SELECT
        unnest(['network', 'month', 'store', 'category', 'supplier']) AS dimension,
        unnest(['all', mo::VARCHAR, store, category, supplier]) AS member,
        *
    FROM returns_cube
)
SELECT
    scope, dimension, member, sum(amount) AS amount, sum(retail_amount) AS retail_amount, sum(quantity) AS quantity,
    sum(lines)::BIGINT AS lines, sum(if(exchange, amount, 0)) AS exchange_amount
FROM members
JOIN (VALUES ('retail'), ('retail_expired'), ('all')) AS scopes(scope) ON scope = 'all' OR contains(scope, site_class)
GROUP BY scope, dimension, member
