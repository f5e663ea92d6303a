WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest))
SELECT * FROM dim
