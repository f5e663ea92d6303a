SELECT execution_date, media_type, count(DISTINCT media_id) AS videos, sum(plays)::BIGINT AS total_plays,
       avg(engagement_pct) AS avg_engagement
FROM dim_media JOIN fact_engagement USING (execution_date, media_id)
WHERE status = 'ready' AND plays >= 1 GROUP BY ALL
