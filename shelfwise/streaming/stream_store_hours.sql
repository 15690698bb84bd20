-- Lines, receipts and revenue by shop and hour.
-- decimals: revenue
SELECT
    canon AS store, date_trunc('hour', transaction_datetime) AS hour_start, count(*) AS lines,
    count(DISTINCT transaction_id) AS receipts, sum(quantity::DECIMAL(20, 3) * price_retail) AS revenue
FROM receipt_lines r
JOIN shop_names ON raw_store = r.store
GROUP BY ALL
