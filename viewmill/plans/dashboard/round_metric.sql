WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
fact AS (SELECT * FROM fact_engagement WHERE execution_date = (SELECT day FROM latest))
SELECT media_id, round(engagement_pct::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS engagement_pct,
       round(hours_watched::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS hours_watched
FROM fact
