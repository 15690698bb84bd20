-- Sales and purchases with months as columns.
WITH lines AS (
    SELECT 'sales' AS source, dimension, member, mo, revenue AS amount, profit AS gain FROM dimension_lines
    UNION ALL
    SELECT 'purchases', dimension, member, mo, amount, markup FROM dimension_purchases
), days AS (
    SELECT 'sales' AS source, sale_date AS day FROM sales_line_mart
    UNION
    SELECT 'purchases', incoming_datetime::DATE FROM purchase_lines WHERE year(incoming_datetime) = 2026
), complete AS (
    SELECT source, list_sort(list(DISTINCT month(day))) AS months
    FROM (FROM days QUALIFY last_day(day) <= max(day) OVER (PARTITION BY source))
    GROUP BY source
), members AS (
    SELECT
        source, dimension, member,
        sum(if(mo = 1, amount, 0)) AS m01, sum(if(mo = 2, amount, 0)) AS m02, sum(if(mo = 3, amount, 0)) AS m03,
        sum(if(mo = 4, amount, 0)) AS m04, sum(if(mo = 5, amount, 0)) AS m05, sum(if(mo = 6, amount, 0)) AS m06,
        sum(if(mo = 7, amount, 0)) AS m07, sum(if(mo = 8, amount, 0)) AS m08, sum(if(mo = 9, amount, 0)) AS m09,
        sum(if(mo = 10, amount, 0)) AS m10, sum(if(mo = 11, amount, 0)) AS m11, sum(if(mo = 12, amount, 0)) AS m12,
        coalesce(sum(amount), 0) AS total, sum(gain) AS gain,
        coalesce(sum(amount) FILTER (len(months) > 2 AND mo IN (months[1], months[2])), 0) AS early,
        coalesce(sum(amount) FILTER (mo IN (months[-1], months[-2])), 0) AS late
    FROM lines
    LEFT JOIN complete USING (source)
    WHERE dimension IN ('product', 'category', 'store', 'supplier')
    GROUP BY ALL
)
SELECT
    source, dimension, member, coalesce(COLUMNS('^m[0-9]+$'), 0) AS '\0', total,
    100 * total / nullif(sum(total) OVER (PARTITION BY source, dimension), 0) AS share_pct,
    100 * gain / nullif(total, 0) AS margin_pct,
    CASE
        WHEN early <= 0 THEN 'flat'
        WHEN late > 1.05 * early THEN 'up'
        WHEN late < 0.95 * early THEN 'down'
        ELSE 'flat'
    END AS trend
FROM members
