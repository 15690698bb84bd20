-- The values of each filter dimension that occur with each member of the others.
SELECT
    dimension AS chosen_dimension, member AS chosen_member, option_dimension,
    list(DISTINCT option ORDER BY option) AS options, count(DISTINCT option)::INT AS option_count
FROM (
    SELECT
        dimension, member,
        unnest(['category', 'supplier', 'store']) AS option_dimension, unnest([category, supplier, store]) AS option
    FROM dimension_lines
    WHERE dimension IN ('category', 'supplier', 'store')
)
WHERE dimension <> option_dimension
GROUP BY ALL
