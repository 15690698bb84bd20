-- Barcodes connected through shared names.
-- decimals: group_revenue
WITH RECURSIVE variants AS (
    SELECT
        barcode, if(trim(product_name, (FROM white_space)) <> '', product_name, NULL) AS name,
        sum(quantity::DECIMAL(20, 3) * price_retail) AS revenue
    FROM receipt_lines
    WHERE barcode IS NOT NULL
    GROUP BY barcode, product_name
), reach AS (
    SELECT barcode, barcode AS other FROM variants
    UNION
    SELECT r.barcode, b.barcode FROM reach r JOIN variants a ON a.barcode = r.other JOIN variants b USING (name)
), leads AS (
    SELECT barcode, min(other) AS lead_barcode FROM reach GROUP BY barcode
), totals AS (
    SELECT
        lead_barcode, count(DISTINCT barcode) AS group_barcodes, count(DISTINCT name) AS group_names,
        sum(revenue) AS group_revenue
    FROM variants
    JOIN leads USING (barcode)
    GROUP BY lead_barcode
)
SELECT * FROM leads JOIN totals USING (lead_barcode)
