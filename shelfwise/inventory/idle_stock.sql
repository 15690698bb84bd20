-- Stock without a recent sale at any site, with the rule that makes it technical.
WITH held AS (
    SELECT
        barcode, site, snapshot_date AS as_of, coalesce(min(product_name), '') AS product_name,
        sum(quantity) AS quantity, sum(quantity::DECIMAL(24, 6) * coalesce(cost_price, 0)) AS value
    FROM stock_snapshots
    JOIN site_names USING (store)
    WHERE snapshot_date = (SELECT max(snapshot_date) FROM stock_snapshots) AND quantity >= 0.001
    GROUP BY ALL
), sold AS (
    SELECT barcode, site, max(transaction_datetime::DATE) AS last_sale
    FROM receipt_lines
    JOIN site_names USING (store)
    JOIN held USING (barcode, site)
    WHERE transaction_datetime::DATE BETWEEN as_of - INTERVAL 12 MONTH AND as_of
    GROUP BY ALL
), delivered AS (
    SELECT barcode, supplier, incoming_datetime::DATE AS last_delivery
    FROM purchase_lines
    WHERE trim(supplier, (FROM white_space)) <> ''
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY incoming_datetime::DATE DESC, supplier) = 1
)
SELECT
    barcode, site AS store, as_of, product_name, quantity, value, last_sale,
    coalesce(as_of - last_sale, 999)::INT AS idle_days, coalesce(supplier, '(no supplier)') AS supplier, last_delivery,
    CASE
        WHEN supplier ILIKE '%brewmat%' OR (supplier ILIKE '%prime%' AND supplier ILIKE '%food%') THEN 'supplier'
        WHEN regexp_matches(
            lower(product_name), 'bag|film|stretch|label|price tag|tape|tray|container|sleeve|sack|glove|napkin'
        ) THEN 'consumable'
        WHEN regexp_matches(lower(product_name), 'coffee beans|milk powder|paper cup|plastic cup|cup lid|stirrer')
            THEN 'machine'
        WHEN regexp_matches(lower(product_name), 'sausage|wiener') AND product_name ILIKE '%1kg%' THEN 'hot_dog'
        ELSE 'none'
    END AS rule
FROM held
LEFT JOIN sold USING (barcode, site)
LEFT JOIN delivered USING (barcode)
WHERE idle_days >= 3
