-- Names whose barcodes have different labels.
-- decimals: revenue, moved_revenue
SELECT
    product_name, count(DISTINCT (p.category, p.supplier)) AS variants, count(DISTINCT barcode) AS barcodes,
    f.category, f.supplier, sum(p.revenue) AS revenue,
    sum(if(p.category = f.category AND p.supplier = f.supplier, 0, p.revenue)) AS moved_revenue
FROM provisional_sales p
JOIN product_abc f USING (product_name)
GROUP BY product_name, f.category, f.supplier
HAVING variants > 1
