WITH measures AS (
    SELECT execution_date, media_id, max(page_loads) AS page_loads, max(plays) AS plays,
           max(play_rate) AS play_rate, max(hours_watched) AS hours_watched,
           max(engagement_pct) AS engagement_pct, max(unique_visitors) AS unique_visitors
    FROM fact_engagement WHERE media_id IS NOT NULL GROUP BY ALL
),
judged AS (
    SELECT execution_date, engagement_pct AS stated,
           CASE WHEN plays > 0 AND duration_seconds > 0
                THEN hours_watched * 3600 / (plays * duration_seconds) END AS implied,
           abs(stated - implied) <= 0.05 AS is_fraction,
           NOT is_fraction AND abs(stated / 100 - implied) <= 0.05 AS is_percent
    FROM dim_media JOIN measures USING (execution_date, media_id) WHERE engagement_pct IS NOT NULL
)
SELECT execution_date, count(*) FILTER (is_fraction) AS fraction, count(*) FILTER (is_percent) AS "percent",
       count(*) FILTER (NOT is_fraction AND NOT is_percent) AS inconsistent, count(*) - count(implied) AS unchecked,
       avg(stated) AS avg_as_stated, avg(if(is_percent, stated / 100, stated)) AS avg_rescaled
FROM judged GROUP BY execution_date
