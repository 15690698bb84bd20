-- The typed rows of usable stock reports.
WITH headers AS (
    SELECT source_file, generate_subscripts(cells, 1) AS place, lower(unnest(cells)) AS title
    FROM stock_reports
    WHERE row_no = 3
), layouts AS (
    SELECT
        source_file,
        regexp_extract(source_file, '[0-9]{1,2}[._-][0-9]{1,2}[._-][0-9]{4}') AS day_first,
        if(
            day_first <> '',
            try_strptime(translate(day_first, '._', '--'), '%d-%m-%Y'),
            try_strptime(regexp_extract(source_file, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'), '%Y-%m-%d')
        )::DATE AS snapshot_date,
        min(place) FILTER (contains(title, 'barcode')) AS barcode_at,
        min(place) FILTER (contains(title, 'product')) AS name_at,
        min(place) FILTER (contains(title, 'store')) AS store_at,
        coalesce(
            min(place) FILTER (contains(title, 'quantity')), min(place) FILTER (contains(title, 'qty'))
        ) AS quantity_at,
        min(place) FILTER (contains(title, 'retail')) AS retail_at,
        min(place) FILTER (contains(title, 'cost')) AS cost_at,
        min(place) FILTER (contains(title, 'article')) AS article_at,
        (FROM white_space) AS blanks
    FROM headers
    GROUP BY source_file
), texts AS (
    SELECT
        source_file, row_no, snapshot_date, trim(regexp_replace(cells[barcode_at], '\.0$', ''), blanks) AS barcode,
        trim(cells[name_at], blanks) AS product_name, trim(cells[store_at], blanks) AS store,
        trim(cells[quantity_at], blanks) AS quantity, trim(cells[retail_at], blanks) AS price_retail,
        trim(cells[cost_at], blanks) AS cost_price, trim(cells[article_at], blanks) AS article
    FROM stock_reports
    JOIN layouts USING (source_file)
    WHERE row_no > 3 AND snapshot_date IS NOT NULL AND barcode_at + store_at + quantity_at IS NOT NULL
), typed AS (
    SELECT
        source_file, row_no, snapshot_date, barcode, product_name, store,
        try_cast(
            regexp_extract(COLUMNS('^(quantity|price_retail|cost_price)$'), '^[+-]?[0-9.]+([eE][+-]?[0-9]+)?$')
            AS DOUBLE
        ) AS '\0',
        article
    FROM texts
)
SELECT
    *,
    CASE
        WHEN regexp_full_match(barcode, '[0-9]{6,14}') IS NOT TRUE THEN 'barcode'
        WHEN (quantity > 0) IS NOT TRUE THEN 'quantity'
        WHEN (length(store) >= 2) IS NOT TRUE THEN 'store'
        WHEN regexp_matches(lower(store), 'expired|reserve|in transit|production') THEN 'service'
        ELSE 'ok'
    END AS verdict
FROM typed
