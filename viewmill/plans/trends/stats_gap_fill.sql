WITH readings AS (
    SELECT media_id, execution_date::DATE AS day, max(plays) AS plays, max(page_loads) AS page_loads,
           max(hours_watched) AS hours_watched
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
calendar AS (
    SELECT media_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM readings GROUP BY media_id
)
SELECT c.media_id, c.day::VARCHAR AS execution_date, plays, page_loads, hours_watched,
       r.day::VARCHAR AS observed_date, (c.day - r.day)::INTEGER AS age_days
FROM calendar c ASOF JOIN readings r ON r.media_id = c.media_id AND c.day >= r.day
