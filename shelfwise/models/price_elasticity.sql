-- A log-log fit of weekly demand on price.
WITH traffic AS (
    SELECT date_trunc('week', day) AS week, count(DISTINCT transaction_id) AS receipts
    FROM paid_retail_lines
    GROUP BY ALL
), weekly AS (
    SELECT barcode, sum(quantity * price_retail) / sum(quantity) AS price, sum(quantity) / receipts AS demand
    FROM paid_retail_lines
    JOIN traffic ON week = date_trunc('week', day)
    GROUP BY barcode, week, receipts
)
SELECT
    barcode, count(*)::INT AS weeks,
    regr_slope(ln(demand), ln(price)) AS elasticity, regr_intercept(ln(demand), ln(price)) AS intercept,
    if(round(max(demand) / min(demand), 12) > 1, corr(ln(demand), ln(price)) ^ 2, NULL) AS r_squared
FROM weekly
GROUP BY barcode
HAVING weeks >= 12 AND round(max(price) / min(price), 12) >= 1.01
