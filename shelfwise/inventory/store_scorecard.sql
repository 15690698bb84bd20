-- Each shop's figures from the other reports.
-- decimals: revenue, profit, dead_value, writeoffs
SELECT
    s.member AS store, (SELECT wholesale FROM trading_shops t WHERE t.store = s.member) AS wholesale,
    revenue, s.profit, margin_pct, receipts, revenue / receipts AS average_receipt, shelf_days, g.gmroi,
    (SELECT coalesce(sum(value), 0) FROM dead_stock_items d WHERE d.store = s.member) AS dead_value,
    (SELECT coalesce(sum(l.lost_revenue), 0) FROM lost_sales l WHERE l.store = s.member) AS lost_revenue,
    (SELECT coalesce(sum(amount), 0) FROM writeoff_summary w WHERE section = 'store' AND w.member = s.member)
        AS writeoffs
FROM sales_by_dimension s
LEFT JOIN stock_turnover USING (dimension, member)
LEFT JOIN gmroi g USING (dimension, member)
WHERE dimension = 'store'
