-- Products with the variation of their revenue over complete months, and their XYZ class.
WITH monthly AS (
    SELECT product_name, mo, sum(revenue) AS revenue, max(mo) OVER () AS last_mo
    FROM sales_line_mart
    GROUP BY product_name, mo
), figures AS (
    SELECT
        product_name, last_mo,
        (count(*) FILTER (mo < last_mo))::INT AS months,
        avg(revenue) FILTER (mo < last_mo) AS mean_revenue,
        stddev_pop(revenue) FILTER (mo < last_mo) / nullif(mean_revenue, 0) AS variation
    FROM monthly
    GROUP BY product_name, last_mo
)
SELECT
    product_name, months, mean_revenue, variation,
    CASE
        WHEN months = 0 THEN '-'
        WHEN months < 0.6 * greatest(1, last_mo - 1) THEN 'Z'
        WHEN round(variation, 12) <= 0.4 THEN 'X'
        WHEN round(variation, 12) <= 0.8 THEN 'Y'
        ELSE 'Z'
    END AS xyz
FROM figures
