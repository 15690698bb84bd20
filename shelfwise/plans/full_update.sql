-- The daily build on freshly loaded stock.
-- override: stock_snapshots = stock_snapshot_load
SELECT *, (SELECT max(snapshot_date) FROM stock_snapshots) AS stock_as_of FROM daily_build
