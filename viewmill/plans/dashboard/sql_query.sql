WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest)),
fact AS (SELECT * FROM fact_engagement WHERE execution_date = (SELECT day FROM latest)),
played AS (
    SELECT row_number() OVER (
               ORDER BY plays DESC NULLS LAST, media_id, unique_visitors DESC NULLS LAST,
                        engagement_pct DESC NULLS LAST)::INTEGER AS position, *
    FROM dim JOIN fact USING (media_id)
)
SELECT media_id, title, project_name, plays FROM played WHERE position <= 20
