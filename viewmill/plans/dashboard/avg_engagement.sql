WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
fact AS (SELECT * FROM fact_engagement WHERE execution_date = (SELECT day FROM latest))
SELECT coalesce(avg(engagement_pct), 0) AS avg_engagement FROM fact
