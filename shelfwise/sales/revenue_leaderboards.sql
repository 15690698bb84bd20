-- The leading categories and shops with their bands.
-- decimals: revenue
SELECT
    dimension, member, row_number() OVER (PARTITION BY dimension ORDER BY revenue DESC, member)::INT AS rank,
    revenue, margin_pct, share_pct,
    CASE
        WHEN round(margin_pct, 10) >= 23 THEN 'high'
        WHEN round(margin_pct, 10) >= 15 THEN 'good'
        WHEN round(margin_pct, 10) >= 9 THEN 'mid'
        WHEN round(margin_pct, 10) >= 5 THEN 'low'
        ELSE 'bad'
    END AS margin_band,
    CASE
        WHEN round(share_pct, 10) >= 10 THEN 'high' WHEN round(share_pct, 10) >= 3 THEN 'mid' ELSE 'low'
    END AS share_band
FROM sales_by_dimension
QUALIFY rank <= CASE dimension WHEN 'category' THEN 12 WHEN 'store' THEN 20 END
