-- Monthly series of the 3500 leading names in sales and in purchases.
-- decimals: amount, gain, quantity
WITH lines AS (
    SELECT 'sales' AS source, product_name, mo, revenue AS amount, profit AS gain, quantity FROM sales_line_mart
    UNION ALL
    SELECT 'purchases', product_name, mo, amount, markup, quantity
    FROM purchase_line_mart
    WHERE product_name IS NOT NULL
), ranks AS (
    SELECT
        source, product_name,
        row_number() OVER (PARTITION BY source ORDER BY sum(amount) DESC NULLS LAST, product_name)::INT AS rank
    FROM lines
    GROUP BY source, product_name
)
SELECT source, product_name, mo, rank, sum(amount) AS amount, sum(gain) AS gain, sum(quantity) AS quantity
FROM lines
JOIN ranks USING (source, product_name)
WHERE rank <= 3500
GROUP BY ALL
