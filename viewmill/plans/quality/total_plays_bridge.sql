WITH totals AS (
    SELECT execution_date, coalesce(sum(plays), 0)::BIGINT AS total_plays FROM fact_engagement GROUP BY execution_date
),
steps AS (
    SELECT *, lag(execution_date) OVER dates AS previous_date, lag(total_plays) OVER dates AS previous_total
    FROM totals WINDOW dates AS (ORDER BY execution_date) QUALIFY previous_date IS NOT NULL
),
readings AS (
    SELECT media_id, execution_date, max(plays) AS plays,
           min(execution_date) OVER (PARTITION BY media_id) = execution_date AS is_first
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY media_id, execution_date
),
earlier AS (
    SELECT media_id, steps.execution_date, plays AS was FROM readings JOIN steps ON readings.execution_date = previous_date
),
moves AS (
    SELECT execution_date, coalesce(plays, 0) - coalesce(was, 0) AS change,
           CASE WHEN plays > was THEN 'gained' WHEN plays <= was THEN 'corrected'
                WHEN is_first THEN 'first_seen' WHEN plays IS NOT NULL THEN 'returned'
                WHEN listed THEN 'unmeasured' ELSE 'delisted' END AS reason
    FROM (SELECT * FROM readings FULL JOIN earlier USING (media_id, execution_date))
    LEFT JOIN (SELECT media_id, execution_date, true AS listed FROM dim_media) USING (media_id, execution_date)
)
SELECT execution_date, previous_date, previous_total,
       sum(if(reason = 'gained', change, 0))::BIGINT AS gained,
       sum(if(reason = 'corrected', change, 0))::BIGINT AS corrected,
       sum(if(reason = 'first_seen', change, 0))::BIGINT AS first_seen,
       sum(if(reason = 'returned', change, 0))::BIGINT AS returned,
       sum(if(reason = 'unmeasured', change, 0))::BIGINT AS unmeasured,
       sum(if(reason = 'delisted', change, 0))::BIGINT AS delisted,
       (total_plays - previous_total - coalesce(sum(change), 0))::BIGINT AS unattributed, total_plays
FROM steps LEFT JOIN moves USING (execution_date) GROUP BY execution_date, previous_date, previous_total, total_plays
