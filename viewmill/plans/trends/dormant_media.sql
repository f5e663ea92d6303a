WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest)),
readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT *, greatest(plays - lag(plays) OVER w, 0) AS gain FROM readings
    WINDOW w AS (PARTITION BY media_id ORDER BY day) QUALIFY row_number() OVER w > 1
),
series AS (
    SELECT r.media_id, r.day, r.plays, g.gain, l.day::DATE AS end_day, r.day > end_day - 30 AS inside
    FROM latest l, readings r LEFT JOIN gains g USING (media_id, day) WHERE r.day <= l.day::DATE
),
idle AS (
    SELECT media_id, arg_max(plays, day) AS plays, max(day) FILTER (gain > 0) AS last_gain,
           max(end_day) - coalesce(last_gain, min(day)) AS idle_days
    FROM series GROUP BY media_id
    HAVING bool_or(inside) AND bool_or(NOT inside) AND count(*) FILTER (inside AND gain > 0) = 0
)
SELECT media_id, title, project_id, plays, last_gain::VARCHAR AS last_gain_date, idle_days::INTEGER AS idle_days
FROM idle JOIN dim USING (media_id) WHERE archived IS NOT TRUE
