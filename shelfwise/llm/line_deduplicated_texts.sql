-- With runs of two lines, a line goes if it is long and not the first of its kind, or in a pair that is not.
WITH texts AS (
    SELECT DISTINCT doc_id, text FROM documents
), physical AS (
    SELECT doc_id, unnest(parts) AS part, generate_subscripts(parts, 1) AS place
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM texts)
), numbered AS (
    SELECT *, count_if(regexp_matches(part, '[^ \t-\r]')) OVER (PARTITION BY doc_id ORDER BY place) AS line_no
    FROM physical
), with_blanks AS (
    SELECT doc_id, line_no, string_agg(part, chr(10) ORDER BY place) AS line FROM numbered GROUP BY ALL
), paired AS (
    SELECT *, lead(bare) OVER (PARTITION BY doc_id ORDER BY line_no) AS next_bare
    FROM (SELECT *, nullif(regexp_replace(line, '^[ \t-\r]+|[ \t-\r]+$', '', 'g'), '') AS bare FROM with_blanks)
), copies AS (
    SELECT *,
        length(bare) >= 200 AND row_number() OVER (PARTITION BY bare ORDER BY doc_id, line_no) > 1 AS long_copy,
        bare || next_bare IS NOT NULL
            AND row_number() OVER (PARTITION BY bare, next_bare ORDER BY doc_id, line_no) > 1 AS pair_copy
    FROM paired
), judged AS (
    SELECT *, (long_copy OR pair_copy OR lag(pair_copy) OVER (PARTITION BY doc_id ORDER BY line_no)) IS TRUE AS goes
    FROM copies
), rebuilt AS (
    SELECT doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '') AS text,
        count(bare) AS n_lines,
        count_if(goes) AS n_removed_lines,
        count_if(goes AND NOT previous_goes) AS n_removed_runs
    FROM (SELECT *, lag(goes, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no) AS previous_goes FROM judged)
    GROUP BY doc_id
)
SELECT documents.doc_id, rebuilt.text,
    coalesce(n_lines, 0)::INT AS n_lines,
    coalesce(n_removed_lines, 0)::INT AS n_removed_lines,
    coalesce(n_removed_runs, 0)::INT AS n_removed_runs
FROM documents LEFT JOIN rebuilt ON documents.doc_id IS NOT DISTINCT FROM rebuilt.doc_id
