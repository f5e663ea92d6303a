WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest)),
ranges(date_range, days) AS (VALUES ('Last 7 days', 7), ('Last 30 days', 30), ('All time', NULL)),
readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT *, greatest(plays - lag(plays) OVER w, 0) AS gain FROM readings
    WINDOW w AS (PARTITION BY media_id ORDER BY day) QUALIFY row_number() OVER w > 1
),
gained AS (
    SELECT date_range, media_id, sum(gain)::BIGINT AS plays_gained FROM gains g, ranges, latest l
    WHERE g.day <= l.day::DATE AND (days IS NULL OR g.day > l.day::DATE - days)
    GROUP BY ALL HAVING plays_gained > 0
)
SELECT date_range, row_number() OVER (PARTITION BY date_range
           ORDER BY plays_gained DESC, media_id)::INTEGER AS position,
       media_id, title, project_id, plays_gained
FROM gained LEFT JOIN dim USING (media_id) QUALIFY position <= 20
