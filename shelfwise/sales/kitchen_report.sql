-- Kitchen sales in seven sections, with ABC classes for the products.
-- decimals: revenue, profit, quantity
WITH cells AS (
    SELECT
        coalesce(nullif(concat_ws('_',
            if(grouping(subgroup) = 0, 'subgroup', NULL), if(grouping(product_name) = 0, 'product', NULL),
            if(grouping(store) = 0, 'store', NULL), if(grouping(mo) = 0, 'month', NULL)
        ), ''), 'total') AS section,
        subgroup, mo, store, product_name, sum(revenue) AS revenue, sum(profit) AS profit, sum(quantity) AS quantity,
        100 * sum(profit) / nullif(sum(revenue), 0) AS margin_pct,
        count(DISTINCT transaction_id) AS receipts, count(DISTINCT barcode) AS skus, count(DISTINCT store) AS stores
    FROM (
        SELECT *, if(starts_with(trim(product_name, (FROM white_space)), 'Bakery'), 'Bakery', 'Deli') AS subgroup
        FROM sales_line_mart
        WHERE kitchen
    )
    GROUP BY GROUPING SETS ((), (subgroup), (mo), (store), (store, mo), (product_name), (product_name, store))
    HAVING count(*) > 0
), shares AS (
    SELECT
        *,
        sum(revenue) OVER (PARTITION BY section ORDER BY revenue DESC)
            / nullif(sum(revenue) OVER (PARTITION BY section), 0) AS cum_share
    FROM cells
)
SELECT
    * EXCLUDE (cum_share),
    CASE
        WHEN section <> 'product' THEN NULL
        WHEN round(cum_share, 13) <= 0.8 THEN 'A'
        WHEN round(cum_share, 13) <= 0.95 THEN 'B'
        ELSE 'C'
    END AS abc
FROM shares
