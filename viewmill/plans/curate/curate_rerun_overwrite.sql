WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
),
dim AS (
    SELECT execution_date, project_id FROM dim_media
    WHERE execution_date NOT IN (SELECT execution_date FROM winners)
    UNION ALL SELECT execution_date, media_info.project.id FROM winners
),
fact AS (
    SELECT execution_date, plays, hours_watched FROM fact_engagement
    WHERE execution_date NOT IN (SELECT execution_date FROM winners)
    UNION ALL SELECT execution_date, stats.play_count, stats.hours_watched FROM winners
)
SELECT execution_date, execution_date IN (SELECT execution_date FROM winners) AS replaced,
       coalesce(d.n, 0) AS dim_rows, coalesce(f.n, 0) AS fact_rows, coalesce(d.projects, 0) AS projects,
       coalesce(f.plays, 0)::BIGINT AS total_plays, coalesce(f.hours, 0) AS total_hours
FROM (SELECT execution_date, count(*) AS n, count(DISTINCT project_id) AS projects FROM dim GROUP BY ALL) d
FULL JOIN (
    SELECT execution_date, count(*) AS n, sum(plays) AS plays, sum(hours_watched) AS hours FROM fact GROUP BY ALL
) f USING (execution_date)
