WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
),
sides AS (
    SELECT execution_date, media_id, stats.play_count AS later,
           json_array(name, media_info.hashed_id, media_info.description, media_info.created, media_info.updated,
                      media_info.duration, media_info.type, media_info.status, media_info.archived,
                      media_info.project.id, media_info.project.name)::VARCHAR AS described_after
    FROM winners
    UNION ALL BY NAME
    SELECT execution_date, media_id,
           json_array(title, hashed_id, description, created_at, updated_at, duration_seconds, media_type, status,
                      archived, project_id, project_name)::VARCHAR AS described_before
    FROM dim_media
    UNION ALL BY NAME
    SELECT execution_date, media_id, plays AS earlier FROM fact_engagement
),
media AS (
    SELECT execution_date, max(described_before) AS was, max(described_after) AS now, max(earlier) AS old_reading,
           max(later) AS new_reading, sum(earlier) AS old_plays
    FROM sides WHERE execution_date IN (SELECT execution_date FROM winners) GROUP BY execution_date, media_id
)
SELECT execution_date, count(now) FILTER (was IS NULL) AS added, count(was) FILTER (now IS NULL) AS removed,
       count(*) FILTER (was <> now) AS edited, count(*) FILTER (new_reading > old_reading) AS plays_up,
       count(*) FILTER (new_reading < old_reading) AS plays_down,
       count(old_reading) FILTER (new_reading IS NULL) AS plays_lost,
       coalesce(sum(old_plays), 0)::BIGINT AS plays_before, coalesce(sum(new_reading), 0)::BIGINT AS plays_after
FROM media GROUP BY execution_date
