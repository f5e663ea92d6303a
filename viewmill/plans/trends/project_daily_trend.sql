WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT *, greatest(plays - lag(plays) OVER w, 0) AS gain FROM readings
    WINDOW w AS (PARTITION BY media_id ORDER BY day) QUALIFY row_number() OVER w > 1
),
days AS (
    SELECT d.project_id, g.day, sum(gain)::BIGINT AS new_plays
    FROM gains g ASOF LEFT JOIN dim_media d ON d.media_id = g.media_id AND g.execution_date >= d.execution_date
    GROUP BY ALL
)
SELECT d.project_id, d.day::VARCHAR AS execution_date, d.new_plays,
       sum(e.new_plays) FILTER (d.day - e.day <= 6)::BIGINT AS last_7_days,
       coalesce(sum(e.new_plays) FILTER (d.day - e.day >= 7), 0)::BIGINT AS previous_7_days,
       (last_7_days - previous_7_days) / nullif(previous_7_days, 0) AS growth
FROM days d JOIN days e ON e.project_id IS NOT DISTINCT FROM d.project_id AND d.day - e.day BETWEEN 0 AND 13
GROUP BY d.project_id, d.day, d.new_plays
