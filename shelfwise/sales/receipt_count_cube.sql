-- Distinct receipts and revenue at thirteen grains.
-- decimals: revenue
SELECT
    coalesce(nullif(concat_ws('+',
        if(grouping(kitchen) = 0, 'kitchen', NULL), if(grouping(store) = 0, 'store', NULL),
        if(grouping(category) = 0, 'category', NULL), if(grouping(supplier) = 0, 'supplier', NULL),
        if(grouping(mo) = 0, 'mo', NULL), if(grouping(dow) = 0, 'dow+hr', NULL)
    ), ''), 'total') AS grain,
    mo, store, category, supplier, dow, hr, kitchen,
    count(DISTINCT transaction_id) AS receipts,
    sum(revenue) AS revenue
FROM sales_line_mart
GROUP BY GROUPING SETS (
    (), (mo), (category), (store), (supplier), (category, mo), (store, mo), (supplier, mo), (store, dow, hr),
    (kitchen), (kitchen, store), (store, category, mo), (store, supplier, mo)
)
