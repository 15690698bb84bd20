-- Money lost in stock under the example slices.
-- decimals: dead_value, writeoffs
SELECT
    slice, dimension, member, count(dead) AS dead_positions, coalesce(sum(value), 0) AS dead_value,
    count(short) AS shortages, coalesce(sum(lost_revenue), 0) AS lost_revenue,
    count(written_off) AS writeoff_count, coalesce(sum(amount_cost), 0) AS writeoffs
FROM stock_slice_rows
WHERE of_efficiency IS NULL
GROUP BY slice, dimension, member
