-- Each month beside the same days of the year before.
-- decimals: revenue, prior_revenue
WITH lines AS (
    SELECT
        canon AS store, transaction_id, quantity::DECIMAL(20, 3) * price_retail AS amount,
        year(transaction_datetime) AS yr, month(transaction_datetime)::INT AS mo,
        strftime(transaction_datetime, '%m-%d') AS month_day
    FROM receipt_lines
    JOIN shop_names ON raw_store = store
), months AS (
    SELECT
        store, mo, sum(if(yr = 2026, amount, 0)) AS revenue, sum(if(yr = 2025, amount, 0)) AS prior_revenue,
        count(DISTINCT transaction_id) FILTER (yr = 2026) AS receipts,
        count(DISTINCT transaction_id) FILTER (yr = 2025) AS prior_receipts
    FROM lines
    WHERE yr = 2026 OR (yr = 2025 AND month_day <= (SELECT max(month_day) FROM lines WHERE yr = 2026))
    GROUP BY mo, ROLLUP (store)
)
SELECT *, 100 * (revenue - prior_revenue) / nullif(abs(prior_revenue), 0) AS change_pct FROM months
