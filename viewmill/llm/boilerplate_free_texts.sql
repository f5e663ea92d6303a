WITH docs AS (SELECT row_number() OVER () AS doc_row, doc_id, source, text, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS trimmed
    FROM (SELECT doc_row, doc_id, source, unnest(coalesce(parts, [NULL])) AS line,
                 generate_subscripts(coalesce(parts, [NULL]), 1) AS number FROM docs)
),
judged AS (
    SELECT *, coalesce(trimmed <> '' AND count(DISTINCT source) OVER (PARTITION BY trimmed) >= 10, false) AS removed
    FROM lines
)
SELECT doc_id,
       if(count(line) = 0, NULL, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '')) AS text,
       count(*) FILTER (removed) AS n_removed_lines
FROM judged GROUP BY doc_row, doc_id
