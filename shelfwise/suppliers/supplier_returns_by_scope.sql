-- Returns per brand in three scopes, with one directory row's terms.
-- decimals: amount, exchange_amount
WITH brands AS (
    SELECT
        scope, supplier, sum(amount) AS amount, sum(if(exchange, amount, 0)) AS exchange_amount,
        sum(lines)::BIGINT AS lines, list_sort(list_distinct(list(counterparty))) AS counterparties
    FROM returns_cube
    JOIN (VALUES ('retail'), ('retail_expired'), ('all')) AS scopes(scope)
        ON scope = 'all' OR contains(scope, site_class)
    GROUP BY scope, supplier
), terms AS (
    SELECT DISTINCT ON (supplier) *
    FROM (
        SELECT
            matrix_supplier AS supplier, returns_allowed, returns_percent,
            nullif(trim(returns_text, (FROM white_space)), '') AS returns_text
        FROM supplier_directory
    )
    ORDER BY ALL DESC NULLS LAST
)
SELECT * FROM brands LEFT JOIN terms USING (supplier)
