WITH measures AS (
    SELECT execution_date, media_id, max(page_loads) AS page_loads, max(plays) AS plays,
           max(play_rate) AS play_rate, max(hours_watched) AS hours_watched,
           max(engagement_pct) AS engagement_pct, max(unique_visitors) AS unique_visitors
    FROM fact_engagement WHERE media_id IS NOT NULL GROUP BY ALL
)
SELECT execution_date, grouping(media_type, status, archived)::INTEGER AS level, media_type, status, archived,
       count(*) AS videos, coalesce(sum(plays), 0)::BIGINT AS total_plays,
       coalesce(sum(unique_visitors), 0)::BIGINT AS total_visitors, coalesce(sum(hours_watched), 0) AS total_hours,
       coalesce(avg(engagement_pct), 0) AS avg_engagement
FROM dim_media LEFT JOIN measures USING (execution_date, media_id) WHERE media_id IS NOT NULL
GROUP BY execution_date, CUBE (media_type, status, archived)
