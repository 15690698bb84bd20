-- Sales attributed to counterparties.
-- decimals: exact_revenue
SELECT member AS counterparty, * EXCLUDE (dimension, member) FROM attributed_sales WHERE dimension = 'counterparty'
