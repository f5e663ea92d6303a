WITH measures AS (
    SELECT execution_date, media_id, max(page_loads) AS page_loads, max(plays) AS plays,
           max(play_rate) AS play_rate, max(hours_watched) AS hours_watched,
           max(engagement_pct) AS engagement_pct, max(unique_visitors) AS unique_visitors
    FROM fact_engagement WHERE media_id IS NOT NULL GROUP BY ALL
)
SELECT execution_date,
       CASE WHEN duration_seconds >= 3600 THEN 3600 WHEN duration_seconds >= 1800 THEN 1800
            WHEN duration_seconds >= 600 THEN 600 WHEN duration_seconds >= 180 THEN 180
            WHEN duration_seconds >= 60 THEN 60 WHEN duration_seconds >= 0 THEN 0 END AS band_start,
       count(*) AS videos, sum(plays)::BIGINT AS total_plays, avg(engagement_pct) AS avg_engagement,
       sum(plays * engagement_pct) / sum(plays) AS weighted_engagement, median(engagement_pct) AS median_engagement
FROM dim_media JOIN measures USING (execution_date, media_id) WHERE plays > 0 AND engagement_pct IS NOT NULL
GROUP BY execution_date, band_start
