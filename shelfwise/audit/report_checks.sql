-- Eight totals against what they should be.
WITH sold AS (
    SELECT sum(revenue) FROM sales_line_mart
), bought AS (
    SELECT sum(amount) FROM purchase_line_mart
), sides(check_name, found, wanted, low, high) AS (
    SELECT 'product_cube', sum(revenue)::DOUBLE, (FROM sold)::DOUBLE, 0.9995, 1.0005 FROM product_store_cube
    UNION ALL SELECT 'counterparty_sales', sum(revenue), (FROM sold), 0.9999, 1.0001 FROM sales_by_counterparty
    UNION ALL SELECT 'entity_sales', sum(revenue), (FROM sold), 0.9999, 1.0001 FROM sales_by_legal_entity
    UNION ALL SELECT 'bridge', sum(amount), (FROM bought), 0.9999, 1.0001 FROM supplier_bridge
    UNION ALL
    SELECT
        'returns', sum(amount), (SELECT sum(amount_purchase) FROM return_lines WHERE year(doc_date) = 2026),
        0.9999, 1.0001
    FROM returns_cube
    UNION ALL
    SELECT 'purchases_to_cost', (FROM bought), sum(revenue) - coalesce(sum(profit), 0), 0.6, 1.3 FROM sales_line_mart
    UNION ALL SELECT 'shortages_priced', count(*) FILTER (lost_revenue > 0), count(*), 0.9, 1 FROM lost_sales
    UNION ALL
    SELECT 'store_gmroi', count(*) FILTER (g.gmroi > 0.3 AND g.gmroi < 15), count(*), 1, 1
    FROM gmroi g WHERE dimension = 'store'
)
SELECT
    check_name, coalesce(found, 0) AS actual, coalesce(wanted, 0) AS expected, actual / nullif(expected, 0) AS ratio,
    coalesce(ratio BETWEEN low AND high, actual = 0) AS passed
FROM sides
