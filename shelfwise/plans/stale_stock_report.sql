-- The published stale list.
-- decimals: quantity, value
SELECT * EXCLUDE (rule), rule <> 'none' AS technical FROM idle_stock
