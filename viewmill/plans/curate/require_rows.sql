WITH files AS (
    SELECT path, regexp_extract(path, '^execution_date=([^/]+)/', 1) AS execution_date,
           CASE WHEN json_type(try_cast(content AS JSON)) = 'OBJECT' THEN content END AS doc
    FROM raw_files WHERE regexp_matches(path, '^execution_date=[^/]+/') AND ends_with(path, '/data.json')
)
SELECT execution_date, count(doc) AS raw_rows, count(*) - count(doc) AS rejected
FROM files GROUP BY execution_date HAVING raw_rows > 0
