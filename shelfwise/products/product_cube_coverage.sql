-- What each shop sells outside the chain's leading products.
-- decimals: revenue, unpublished_revenue
SELECT
    store, count(*) AS products, count(*) FILTER (NOT published) AS unpublished_products,
    sum(revenue) AS revenue, sum(if(published, 0, revenue)) AS unpublished_revenue,
    100 * sum(if(published, revenue, 0)) / nullif(sum(revenue), 0) AS covered_pct
FROM product_store_cube
GROUP BY store
