WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT r.media_id, r.execution_date, r.day, greatest(r.plays - p.plays, 0) AS gain
    FROM readings r JOIN readings p ON p.media_id = r.media_id AND p.day = r.day - 1
),
aged AS (
    SELECT *, row_number() OVER (media ORDER BY day DESC) - 1 AS later, day = min(day) OVER media AS is_first
    FROM daily WINDOW media AS (PARTITION BY media_id)
)
SELECT media_id, count(*) AS days, max(execution_date) AS last_date,
       sum(gain * if(is_first, 1, 0.5) * pow(0.5, later)) AS fast,
       sum(gain * if(is_first, 1, 0.1) * pow(0.9, later)) AS slow, fast / nullif(slow, 0) AS momentum
FROM aged GROUP BY media_id
