-- Each brand's money, bonus and margins.
-- decimals: revenue, profit, purchases, returned, exchanged, dead_value
WITH amounts AS (
    SELECT supplier, revenue, profit FROM sales_line_mart
    UNION ALL BY NAME SELECT supplier, amount AS purchases FROM purchase_line_mart
    UNION ALL BY NAME SELECT supplier, amount AS returned FROM returns_cube WHERE NOT exchange
    UNION ALL BY NAME SELECT supplier, amount AS exchanged FROM returns_cube WHERE exchange
    UNION ALL BY NAME SELECT supplier, value AS dead_value FROM dead_stock_items
), brands AS (
    SELECT
        supplier, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit,
        coalesce(sum(purchases), 0) AS purchases, coalesce(sum(returned), 0) AS returned,
        coalesce(sum(exchanged), 0) AS exchanged, coalesce(sum(dead_value), 0) AS dead_value
    FROM amounts
    GROUP BY supplier
), rates AS (
    SELECT matrix_supplier AS supplier, min(bonus_pct) AS bonus_pct FROM supplier_terms_clean GROUP BY matrix_supplier
)
SELECT
    brands.*, bonus_pct, coalesce(greatest(0, purchases - returned) * bonus_pct / 100, 0) AS bonus,
    100 * profit / nullif(revenue, 0) AS margin_pct, 100 * (profit + bonus) / nullif(revenue, 0) AS real_margin_pct,
    shelf_days
FROM brands
LEFT JOIN rates USING (supplier)
LEFT JOIN stock_turnover ON dimension = 'supplier' AND member = brands.supplier
