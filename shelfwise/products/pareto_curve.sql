-- Cumulative revenue at rank 1 and at every multiple of the step.
SELECT row_number() OVER (ORDER BY revenue DESC) AS rank, 100 * cum_share AS cum_pct, count(*) OVER () AS products
FROM product_abc
QUALIFY rank = 1 OR rank % ceil(products / 200)::BIGINT = 0
