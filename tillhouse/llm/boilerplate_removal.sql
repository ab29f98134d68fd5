WITH split AS (
    SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line,
           generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM documents
    WHERE text <> ''
), lines AS (
    SELECT *, trim(line, E' \t\n\f\r' || chr(11)) AS content FROM split
), marked AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 10 AS is_boilerplate FROM lines
), cleaned AS (
    SELECT doc_id, string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate) AS kept,
           count(*) AS n_lines, count(*) FILTER (is_boilerplate) AS n_removed
    FROM marked
    GROUP BY doc_id
)
SELECT doc_id, CASE WHEN text IS NOT NULL THEN coalesce(kept, '') END AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed
FROM documents
LEFT JOIN cleaned USING (doc_id)
