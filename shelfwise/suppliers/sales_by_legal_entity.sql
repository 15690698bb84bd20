-- Sales attributed to legal entities.
-- decimals: exact_revenue
SELECT member AS entity, * EXCLUDE (dimension, member) FROM attributed_sales WHERE dimension = 'entity'
