WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
dim AS (SELECT * FROM dim_media WHERE execution_date = (SELECT day FROM latest)),
measures AS (
    SELECT execution_date, media_id, max(page_loads) AS page_loads, max(plays) AS plays,
           max(play_rate) AS play_rate, max(hours_watched) AS hours_watched,
           max(engagement_pct) AS engagement_pct, max(unique_visitors) AS unique_visitors
    FROM fact_engagement WHERE media_id IS NOT NULL GROUP BY ALL
),
projects AS (
    SELECT project_id, min(project_name) AS project_name, count(*) AS videos,
           count(*) FILTER (plays > 0) AS played_videos, coalesce(sum(plays), 0)::BIGINT AS total_plays,
           coalesce(sum(hours_watched), 0) AS total_hours,
           sum(plays) FILTER (page_loads IS NOT NULL)
               / nullif(sum(page_loads) FILTER (plays IS NOT NULL), 0) AS play_rate,
           sum(plays * engagement_pct) FILTER (plays > 0)
               / sum(plays) FILTER (plays > 0 AND engagement_pct IS NOT NULL) AS weighted_engagement
    FROM dim LEFT JOIN measures USING (execution_date, media_id) WHERE media_id IS NOT NULL GROUP BY project_id
)
SELECT *, total_plays / nullif(sum(total_plays) OVER (), 0) AS play_share FROM projects
