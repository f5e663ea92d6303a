WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
)
SELECT d.execution_date, count(*) AS media, count(*) FILTER (r.execution_date = d.execution_date) AS measured,
       count(*) FILTER (r.execution_date < d.execution_date) AS stale, count(*) - count(plays) AS never_measured,
       coalesce(sum(plays) FILTER (r.execution_date = d.execution_date), 0)::BIGINT AS measured_plays,
       coalesce(sum(plays) FILTER (r.execution_date < d.execution_date), 0)::BIGINT AS missing_plays
FROM dim_media d ASOF LEFT JOIN readings r ON r.media_id = d.media_id AND d.execution_date >= r.execution_date
WHERE d.media_id IS NOT NULL GROUP BY d.execution_date
