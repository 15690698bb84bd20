-- Return documents by month and site.
SELECT
    month(doc_date)::INT AS mo, coalesce(canon, r.store) AS store,
    count(DISTINCT doc_number) AS documents, count(*) AS lines
FROM return_lines r
LEFT JOIN shop_names ON raw_store = r.store
WHERE year(doc_date) = 2026
GROUP BY ALL
