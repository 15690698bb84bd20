-- Stale stock by site and technical rule.
-- decimals: value
SELECT store, rule, count(*) AS positions, sum(value) AS value FROM idle_stock GROUP BY ALL
