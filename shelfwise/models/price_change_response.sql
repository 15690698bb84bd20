-- Price changes with the units of the two weeks on either side.
-- decimals: old_price, new_price, units_before, units_after
WITH prices AS (
    SELECT barcode, day, price_retail
    FROM paid_retail_lines
    GROUP BY barcode, day, price_retail
    QUALIFY row_number() OVER (PARTITION BY barcode, day ORDER BY sum(quantity) DESC, price_retail) = 1
), changes AS (
    SELECT
        barcode, day AS change_date,
        lag(price_retail) OVER (PARTITION BY barcode ORDER BY day) AS old_price, price_retail AS new_price
    FROM prices
    QUALIFY old_price <> new_price
), around AS (
    SELECT
        c.*, sum(if(day < change_date, quantity, 0)) AS units_before,
        sum(if(day < change_date, 0, quantity)) AS units_after
    FROM changes c
    JOIN paid_retail_lines l ON l.barcode = c.barcode AND day BETWEEN change_date - 14 AND change_date + 13
    GROUP BY ALL
)
SELECT
    *,
    100 * (new_price - old_price) / old_price AS price_pct,
    100 * (units_after - units_before) / nullif(units_before, 0) AS units_pct,
    change_date BETWEEN (SELECT min(day) + 14 FROM paid_retail_lines)
        AND (SELECT max(day) - 13 FROM paid_retail_lines) AS complete
FROM around
