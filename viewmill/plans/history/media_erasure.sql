WITH listed AS (
    SELECT media_id FROM dim_media WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC) = 1 AND archived
),
stored AS (
    SELECT *, coalesce(media_id IN (SELECT media_id FROM listed), false) AS erased
    FROM (
        SELECT 'raw_envelopes' AS table_name, execution_date, media_id FROM raw_envelopes
        UNION ALL SELECT 'dim_media', execution_date, media_id FROM dim_media
        UNION ALL SELECT 'fact_engagement', execution_date, media_id FROM fact_engagement
    )
)
SELECT table_name, execution_date, count(*) AS rows_before, count(DISTINCT media_id) FILTER (erased) AS erased_media,
       count(*) FILTER (NOT erased) AS rows_after, count(DISTINCT media_id) FILTER (NOT erased) AS media_after
FROM stored GROUP BY table_name, execution_date
