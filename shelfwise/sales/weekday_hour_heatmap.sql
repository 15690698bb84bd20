-- Revenue and receipts by weekday and hour, per shop and for the chain.
-- decimals: revenue
WITH cells AS (
    SELECT store, dow, hr, sum(revenue) AS amount, count(DISTINCT transaction_id) AS receipts
    FROM sales_line_mart
    GROUP BY ALL
)
SELECT
    store, dow, hr, sum(amount) AS revenue, sum(receipts)::BIGINT AS receipts,
    row_number() OVER (PARTITION BY store ORDER BY sum(amount) DESC, dow, hr) = 1 AS peak
FROM cells
GROUP BY dow, hr, ROLLUP (store)
