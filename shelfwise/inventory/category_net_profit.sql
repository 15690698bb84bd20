-- Category profit less write-offs.
-- decimals: revenue, profit, writeoffs, net_profit
SELECT
    s.member AS category, revenue, coalesce(s.profit, 0) AS profit, coalesce(amount, 0) AS writeoffs,
    coalesce(s.profit, 0) - writeoffs AS net_profit, 100 * net_profit / nullif(revenue, 0) AS net_margin_pct
FROM sales_by_dimension s
LEFT JOIN writeoff_summary w ON section = 'category' AND w.member = s.member
WHERE dimension = 'category'
