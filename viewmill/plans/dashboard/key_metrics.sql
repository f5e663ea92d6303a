WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest)),
fact AS (SELECT * FROM fact_engagement WHERE execution_date = (SELECT day FROM latest))
SELECT execution_date, (SELECT count(*) FROM dim) AS total_videos, coalesce(sum(plays), 0)::BIGINT AS total_plays,
       coalesce(sum(unique_visitors), 0)::BIGINT AS total_visitors, coalesce(avg(engagement_pct), 0) AS avg_engagement
FROM fact GROUP BY execution_date
