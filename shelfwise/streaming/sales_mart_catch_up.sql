-- Merged load by load, the month mart equals one built at once.
-- decimals: quantity, revenue, profit
SELECT * FROM sales_month_mart
