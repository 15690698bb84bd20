-- The shops with sales in the year.
SELECT
    store, bool_or(wholesale) AS wholesale, min(sale_date) AS first_sale, max(sale_date) AS last_sale,
    count(DISTINCT sale_date) AS days
FROM sales_line_mart
GROUP BY store
