-- Monthly purchases beside sales, by category and by each kind of supplier.
WITH sides AS (
    SELECT dimension, member, mo, amount FROM dimension_purchases WHERE dimension NOT IN ('store', 'product')
    UNION ALL BY NAME
    SELECT dimension, member, mo, revenue, profit FROM dimension_lines WHERE dimension IN ('category', 'supplier')
    UNION ALL BY NAME
    SELECT dimension, member, mo, revenue, profit FROM attributed_sales
)
SELECT
    dimension, member, mo,
    coalesce(sum(amount), 0) AS purchases, coalesce(sum(revenue), 0) AS revenue, coalesce(sum(profit), 0) AS profit
FROM sides
GROUP BY ALL
