WITH final AS (
    SELECT * FROM run_ledger QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY end_time DESC) = 1
),
messages AS (SELECT *, regexp_replace(unnest(errors), '[0-9]+', '#', 'g') AS pattern FROM final)
SELECT pattern, split_part(pattern, ':', 1) AS kind, count(*) AS messages, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (status = 'FAILED') AS failed_runs,
       min(execution_date) AS first_date, max(execution_date) AS last_date
FROM messages WHERE pattern IS NOT NULL GROUP BY pattern
