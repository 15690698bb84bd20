-- Sales split by purchase shares, among counterparties and among entities.
WITH shares AS (
    SELECT
        dimension, member, barcode,
        sum(amount) / sum(sum(amount)) OVER (PARTITION BY dimension, barcode) AS w,
        count(*) OVER (PARTITION BY dimension, barcode) AS parties
    FROM dimension_purchases
    WHERE amount > 0
    GROUP BY dimension, member, barcode
)
SELECT
    dimension, coalesce(member, '(no purchase in year)') AS member, mo,
    sum(revenue * coalesce(w, 1)) AS revenue, sum(profit * coalesce(w, 1)) AS profit,
    sum(quantity * coalesce(w, 1)) AS quantity, sum(if(parties > 1, 0, revenue)) AS exact_revenue,
    sum(revenue * coalesce(w * w, 1)) AS purity_revenue
FROM (SELECT unnest(['counterparty', 'entity']) AS dimension, * FROM sales_line_mart)
LEFT JOIN shares USING (dimension, barcode)
GROUP BY ALL
