WITH ordered AS (
    SELECT *, min(execution_date) OVER (PARTITION BY media_id) AS first_date,
           row_number() OVER (
               PARTITION BY media_id ORDER BY execution_date DESC, ingestion_timestamp DESC, write_id DESC) AS age
    FROM raw_envelopes WHERE media_id IS NOT NULL
),
measured AS (
    SELECT * FROM ordered WHERE stats.play_count IS NOT NULL QUALIFY age = min(age) OVER (PARTITION BY media_id)
)
SELECT media_id, n.first_date, n.execution_date AS last_date, n.name AS title, n.media_info.status AS status,
       n.media_info.project.id AS project_id, m.execution_date AS stats_date, m.stats.play_count AS plays,
       m.stats.hours_watched AS hours_watched, m.stats.engagement AS engagement_pct
FROM ordered n LEFT JOIN measured m USING (media_id) WHERE n.age = 1
