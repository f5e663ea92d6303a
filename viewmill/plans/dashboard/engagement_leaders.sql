WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
fact AS (SELECT * FROM fact_engagement WHERE execution_date = (SELECT day FROM latest)),
leaders AS (
    SELECT row_number() OVER (
               ORDER BY engagement DESC NULLS LAST, media_id NULLS LAST, hours_watched DESC NULLS LAST,
                        media_name NULLS LAST, plays DESC, unique_visitors DESC NULLS LAST)::INTEGER AS position, *
    FROM (
        SELECT *, round(engagement_pct::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS engagement,
               round(hours_watched::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE AS hours
        FROM fact WHERE plays > 0
    )
)
SELECT position, media_id, media_name, plays, unique_visitors, engagement AS engagement_pct, hours AS hours_watched
FROM leaders WHERE position <= 15
