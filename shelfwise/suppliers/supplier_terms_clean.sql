-- Terms read from the directory's free text.
WITH texts AS (
    SELECT
        incoming_supplier, matrix_supplier, lower(trim(retro_bonus, (FROM white_space))) AS bonus,
        lower(delivery) AS delivery, lower(trim(returns_text, (FROM white_space))) AS policy
    FROM supplier_directory
)
SELECT
    incoming_supplier, matrix_supplier,
    try_cast(replace(regexp_extract(bonus, '^[+-]?([0-9]*[.,])?[0-9]+'), ',', '.') AS DOUBLE) AS bonus_pct,
    CASE
        WHEN bonus_pct IS NULL THEN 'none' WHEN bonus_pct >= 20 THEN 'high' WHEN bonus_pct >= 10 THEN 'mid' ELSE 'low'
    END AS bonus_band,
    CASE WHEN contains(delivery, 'shop') THEN 'shop' WHEN contains(delivery, 'depot') THEN 'depot' END AS route,
    CASE
        WHEN policy IN ('yes', 'available') THEN 'yes' WHEN policy = 'no' THEN 'no' WHEN policy <> '' THEN 'conditional'
    END AS return_policy
FROM texts
