WITH cells AS (
    SELECT execution_date,
           unnest(['title', 'hashed_id', 'description', 'created_at', 'updated_at', 'media_type', 'status',
                   'project_name']) AS column_name,
           unnest([title, hashed_id, description, created_at, updated_at, media_type, status, project_name]) AS value
    FROM dim_media
),
commonest AS (
    SELECT execution_date, column_name, value AS top_value, count(*) AS n FROM cells WHERE value IS NOT NULL
    GROUP BY execution_date, column_name, value
    QUALIFY row_number() OVER (PARTITION BY execution_date, column_name ORDER BY n DESC, value) = 1
)
SELECT execution_date, column_name, count(*) AS row_count, count(*) - count(value) AS nulls,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blanks, count(DISTINCT value) AS distinct_values,
       max(length(value))::INTEGER AS max_length, max(top_value) AS top_value, coalesce(max(n), 0) AS top_count
FROM cells LEFT JOIN commonest USING (execution_date, column_name) GROUP BY execution_date, column_name
