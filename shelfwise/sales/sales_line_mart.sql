-- The year's shop lines, labelled by their name's best-selling variant in the matrix.
-- decimals: quantity, revenue, profit
WITH winners AS (
    SELECT product_name, category, supplier
    FROM provisional_sales
    WHERE listed
    GROUP BY product_name, category, supplier
    QUALIFY row_number() OVER (PARTITION BY product_name ORDER BY sum(revenue) DESC, category, supplier) = 1
)
SELECT
    transaction_id, sale_date, mo, dow, hr, store, wholesale, barcode, p.product_name,
    coalesce(w.category, p.category) AS category,
    coalesce(w.supplier, p.supplier) AS supplier,
    w.product_name IS NOT NULL AS in_matrix,
    prefix IN ('Deli', 'Bakery') AND NOT wholesale AS kitchen,
    quantity, revenue, profit
FROM provisional_sales p
LEFT JOIN winners w ON w.product_name = p.product_name
