WITH totals AS (
    SELECT media_id, measure, execution_date, max(value) AS current_value
    FROM (
        SELECT media_id, execution_date,
               unnest(['page_loads', 'plays', 'unique_visitors', 'hours_watched']) AS measure,
               unnest([page_loads, plays, unique_visitors, hours_watched]) AS value
        FROM fact_engagement
    )
    WHERE media_id IS NOT NULL AND value IS NOT NULL GROUP BY ALL
)
SELECT media_id, measure, execution_date, lag(execution_date) OVER w AS previous_date,
       lag(current_value) OVER w AS previous_value, current_value, previous_value - current_value AS fall
FROM totals WINDOW w AS (PARTITION BY media_id, measure ORDER BY execution_date)
QUALIFY current_value < previous_value
