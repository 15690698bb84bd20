-- Revenue with months as columns.
-- decimals: m01, m02, m03, m04, m05, m06, m07, m08, m09, m10, m11, m12, total
SELECT * EXCLUDE (source) FROM month_pivots WHERE source = 'sales'
