-- The snapshot table after the waiting reports are loaded.
-- decimals: quantity, price_retail, cost_price
WITH loaded AS (
    SELECT
        concat_ws(
            '_', barcode, regexp_replace(store, '[ ,''"]', '_', 'g'), strftime(snapshot_date, '%Y%m%d')
        ) AS record_id,
        snapshot_date, store, barcode,
        any_value(product_name ORDER BY source_file, row_no) AS product_name,
        sum(quantity::DECIMAL(28, 9)) AS quantity,
        max(price_retail)::DECIMAL(28, 9) AS price_retail, max(cost_price)::DECIMAL(28, 9) AS cost_price,
        any_value(article ORDER BY source_file, row_no) AS article, min(source_file) AS source_file
    FROM stock_report_parse
    WHERE verdict = 'ok'
    GROUP BY snapshot_date, store, barcode
)
SELECT * FROM loaded
UNION ALL BY NAME
SELECT * EXCLUDE (loaded_at) FROM stock_snapshots WHERE snapshot_date NOT IN (SELECT snapshot_date FROM loaded)
