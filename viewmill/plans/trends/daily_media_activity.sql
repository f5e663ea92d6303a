WITH readings AS (
    SELECT media_id, execution_date::DATE AS day, max(plays) AS plays, max(page_loads) AS page_loads,
           max(hours_watched) AS hours_watched
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
)
SELECT r.media_id, r.day::VARCHAR AS execution_date, (r.day - p.day)::INTEGER AS days_covered,
       if(r.plays < p.plays, 0, r.plays - p.plays) AS new_plays,
       if(r.page_loads < p.page_loads, 0, r.page_loads - p.page_loads) AS new_loads,
       if(r.hours_watched < p.hours_watched, 0, r.hours_watched - p.hours_watched) AS new_hours,
       r.plays < p.plays AS plays_fell
FROM readings r ASOF JOIN readings p ON p.media_id = r.media_id AND r.day > p.day
