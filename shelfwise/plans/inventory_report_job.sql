-- Totals of the inventory reports.
-- decimals: dead_value, off_matrix_value, writeoff_amount
SELECT
    (SELECT max(snapshot_date) FROM stock_snapshots) AS stock_as_of,
    (SELECT count(*) FROM dead_stock_items) AS dead_positions,
    (SELECT coalesce(sum(value), 0) FROM dead_stock_items) AS dead_value,
    (SELECT count(*) FROM off_matrix_dead_stock) AS off_matrix_barcodes,
    (SELECT coalesce(sum(value), 0) FROM off_matrix_dead_stock) AS off_matrix_value,
    (SELECT count(*) FROM move_plan) AS moves,
    (SELECT count(DISTINCT product_name) FROM move_plan) AS move_products,
    (SELECT coalesce(sum(value), 0)::BIGINT FROM move_plan) AS move_value,
    (SELECT count(*) FROM shortage_list WHERE piece_goods) AS shortages,
    (SELECT count(*) FROM shortage_list WHERE NOT piece_goods) AS nonpiece_shortages,
    (SELECT count(*) FROM cross_sell_shortlist) AS item_pairs,
    (SELECT count(*) FROM basket_category_pairs WHERE published) AS category_pairs,
    (SELECT coalesce(sum(amount), 0) FROM writeoff_summary WHERE section = 'category') AS writeoff_amount
