-- Every site name in the documents, with the name it has once trimmed and made canonical.
WITH written AS (
    SELECT store FROM receipt_lines
    UNION SELECT store FROM stock_snapshots
    UNION SELECT store FROM purchase_lines
    UNION SELECT store FROM control_docs
)
SELECT store, coalesce(canon, bare) AS site
FROM (SELECT store, trim(store, (FROM white_space)) AS bare FROM written)
LEFT JOIN store_names ON raw_store = bare
