WITH base AS (
    SELECT execution_date, true AS in_dim, project_id, NULL::BIGINT AS plays FROM dim_media
    UNION ALL SELECT execution_date, false, NULL, plays FROM fact_engagement
),
winners AS (
    SELECT *, execution_date <= (SELECT coalesce(max(execution_date), '') FROM base) AS backfilled FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
),
versions(version, has_backfill, has_daily) AS (
    VALUES ('base', false, false), ('backfill', true, false), ('daily', true, true), ('undo', false, true),
           ('current', false, true)
),
loaded AS (SELECT version, winners.* FROM versions JOIN winners ON if(backfilled, has_backfill, has_daily)),
stored AS (
    SELECT * FROM (SELECT version, base.* FROM versions, base) ANTI JOIN loaded USING (version, execution_date)
    UNION ALL SELECT version, execution_date, true, media_info.project.id, NULL FROM loaded
    UNION ALL SELECT version, execution_date, false, NULL, stats.play_count FROM loaded
)
SELECT version, execution_date, count(*) FILTER (in_dim) AS dim_rows, count(*) FILTER (NOT in_dim) AS fact_rows,
       count(DISTINCT project_id) AS projects, coalesce(sum(plays), 0)::BIGINT AS total_plays
FROM stored GROUP BY version, execution_date
