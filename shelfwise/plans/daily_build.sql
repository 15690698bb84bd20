-- The size of the main reports, built on the synced matrix.
-- override: assortment_matrix = current_matrix
WITH sizes(report, row_count, total) AS (
    SELECT 'sales_by_dimension', count(*), sum(revenue)::DOUBLE FROM sales_by_dimension
    UNION ALL SELECT 'product_abc', count(*), sum(revenue) FROM product_abc
    UNION ALL SELECT 'dead_stock_items', count(*), sum(value) FROM dead_stock_items
    UNION ALL SELECT 'move_plan', count(*), sum(value) FROM move_plan
    UNION ALL SELECT 'shortage_list', count(*), sum(month_need) FROM shortage_list
    UNION ALL SELECT 'cross_sell_shortlist', count(*), sum(receipts) FROM cross_sell_shortlist
    UNION ALL SELECT 'writeoff_summary', count(*), sum(amount) FROM writeoff_summary
    UNION ALL SELECT 'matrix_sheet_mirror', count(*), 0 FROM matrix_sheet_mirror
    UNION ALL SELECT 'purchases_by_dimension', count(*), sum(amount) FROM purchases_by_dimension
    UNION ALL SELECT 'sales_by_counterparty', count(*), sum(revenue) FROM sales_by_counterparty
    UNION ALL SELECT 'returns_cube', count(*), sum(amount) FROM returns_cube
    UNION ALL SELECT 'stale_stock_report', count(*), sum(value) FROM stale_stock_report
)
SELECT report, row_count, coalesce(total, 0) AS total FROM sizes
