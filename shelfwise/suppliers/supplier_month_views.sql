-- Monthly purchases beside sales under each meaning of "supplier".
-- decimals: purchases
SELECT * FROM bought_and_sold WHERE dimension <> 'category'
