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
scored AS (
    SELECT media_id, title, plays, engagement_pct,
           (plays * engagement_pct + median(plays) OVER () * avg(engagement_pct) OVER ())
               / (plays + median(plays) OVER ()) AS score
    FROM dim JOIN measures USING (execution_date, media_id) WHERE plays > 0 AND engagement_pct BETWEEN 0 AND 1
)
SELECT row_number() OVER (ORDER BY score DESC, media_id)::INTEGER AS position, * FROM scored QUALIFY position <= 15
