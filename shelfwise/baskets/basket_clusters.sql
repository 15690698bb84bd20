-- Products connected through purchase links.
WITH RECURSIVE reach AS (
    SELECT barcode, barcode AS other FROM link_ends
    UNION
    SELECT r.barcode, partner FROM reach r JOIN link_ends l ON l.barcode = r.other
), members AS (
    SELECT barcode, min(other) AS cluster FROM reach GROUP BY barcode
), sizes AS (
    SELECT
        cluster, count(DISTINCT barcode) AS cluster_items, count(*) // 2 AS cluster_links,
        count(DISTINCT category) AS cluster_categories
    FROM link_ends
    JOIN members USING (barcode)
    GROUP BY cluster
)
SELECT * FROM members JOIN sizes USING (cluster)
