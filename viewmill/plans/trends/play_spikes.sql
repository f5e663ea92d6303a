WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT r.media_id, r.execution_date, r.day, greatest(r.plays - p.plays, 0) AS gain
    FROM readings r JOIN readings p ON p.media_id = r.media_id AND p.day = r.day - 1
),
judged AS (
    SELECT *, count(*) OVER recent AS known, median(gain::DOUBLE) OVER recent AS baseline,
           mad(gain::DOUBLE) OVER recent AS spread
    FROM daily
    WINDOW recent AS (
        PARTITION BY media_id ORDER BY day RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)
SELECT media_id, execution_date, gain AS new_plays, baseline, spread, (gain - baseline) / greatest(spread, 1) AS score
FROM judged WHERE known >= 7 AND score >= 10
