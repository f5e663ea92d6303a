WITH daily AS (
    SELECT project_id, execution_date, project_name FROM dim_media
    WHERE project_id IS NOT NULL AND project_name IS NOT NULL GROUP BY project_id, execution_date, project_name
    QUALIFY row_number() OVER (PARTITION BY project_id, execution_date ORDER BY count(*) DESC, project_name) = 1
),
renames AS (
    SELECT *, lag(project_name) OVER (PARTITION BY project_id ORDER BY execution_date) AS previous_name FROM daily
    QUALIFY project_name IS DISTINCT FROM previous_name
)
SELECT project_id, row_number() OVER w::INTEGER AS name_no, project_name, previous_name,
       execution_date AS valid_from, lead(execution_date) OVER w AS valid_to
FROM renames WINDOW w AS (PARTITION BY project_id ORDER BY execution_date)
