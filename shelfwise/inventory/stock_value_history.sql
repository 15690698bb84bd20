-- Stock of every site on every snapshot date.
-- decimals: quantity, value
WITH sited AS (
    SELECT * FROM stock_snapshots JOIN site_names USING (store)
), grid AS (
    SELECT site, unnest((SELECT list(DISTINCT snapshot_date) FROM sited)) AS snapshot_date
    FROM (SELECT DISTINCT site FROM sited)
), cells AS (
    SELECT
        snapshot_date, site AS store, count(DISTINCT barcode) AS barcodes, coalesce(sum(quantity), 0) AS quantity,
        coalesce(sum(quantity::DECIMAL(20, 3) * cost_price), 0) AS value
    FROM grid
    LEFT JOIN (FROM sited WHERE quantity >= 0.001) USING (snapshot_date, site)
    GROUP BY snapshot_date, ROLLUP (site)
)
SELECT *, 100 * (value - lag(value) OVER dates) / nullif(lag(value) OVER dates, 0) AS change_pct
FROM cells
WINDOW dates AS (PARTITION BY store ORDER BY snapshot_date)
