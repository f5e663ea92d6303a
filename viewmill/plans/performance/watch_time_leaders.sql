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
)
SELECT row_number() OVER (ORDER BY hours_watched DESC, media_id)::INTEGER AS position, media_id, title, project_name,
       plays, hours_watched, CASE WHEN plays > 0 THEN 60 * hours_watched / plays END AS minutes_per_play,
       hours_watched / nullif(sum(hours_watched) OVER (), 0) AS share_of_hours
FROM dim JOIN measures USING (execution_date, media_id) WHERE hours_watched IS NOT NULL QUALIFY position <= 10
