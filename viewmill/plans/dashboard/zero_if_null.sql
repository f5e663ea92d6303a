WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
fact AS (SELECT * FROM fact_engagement WHERE execution_date = (SELECT day FROM latest))
SELECT media_id, coalesce(plays, 0) AS plays, coalesce(unique_visitors, 0) AS unique_visitors,
       coalesce(engagement_pct, 0) AS engagement_pct
FROM fact
