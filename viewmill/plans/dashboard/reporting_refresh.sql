WITH loaded AS (
    SELECT execution_date, media_id, media_info.project.id AS project_id, stats.play_count AS plays FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
),
wide AS (
    SELECT execution_date, project_id, plays, true AS rebuilt FROM loaded WHERE media_id IS NOT NULL
    UNION ALL
    SELECT execution_date, project_id, plays, false
    FROM fact_engagement JOIN dim_media USING (media_id, execution_date)
    WHERE execution_date NOT IN (SELECT execution_date FROM loaded)
)
SELECT execution_date, rebuilt, count(*) AS row_count, count(DISTINCT project_id) AS projects,
       coalesce(sum(plays), 0)::BIGINT AS total_plays
FROM wide GROUP BY execution_date, rebuilt
