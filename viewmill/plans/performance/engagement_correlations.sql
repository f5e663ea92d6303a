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
metrics(metric) AS (VALUES ('plays'), ('unique_visitors'), ('play_rate'), ('duration_seconds')),
pairs AS (
    SELECT metric, engagement_pct AS y,
           CASE metric WHEN 'plays' THEN plays WHEN 'unique_visitors' THEN unique_visitors
                       WHEN 'play_rate' THEN play_rate ELSE duration_seconds END AS x
    FROM metrics, dim JOIN measures USING (execution_date, media_id)
    WHERE plays > 0 AND y IS NOT NULL AND x IS NOT NULL
),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY metric ORDER BY x) + (count(*) OVER (PARTITION BY metric, x) - 1) / 2 AS x_rank,
           rank() OVER (PARTITION BY metric ORDER BY y) + (count(*) OVER (PARTITION BY metric, y) - 1) / 2 AS y_rank
    FROM pairs
)
SELECT metric, count(x) AS pairs,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS pearson,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x_rank, y_rank) END AS spearman
FROM metrics LEFT JOIN ranked USING (metric) GROUP BY metric
