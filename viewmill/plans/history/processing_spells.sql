WITH known AS (SELECT media_id, execution_date, status FROM dim_media
    WHERE media_id IS NOT NULL AND status IS NOT NULL),
waiting AS (SELECT * FROM known WHERE status IN ('queued', 'processing')),
settled AS (SELECT * FROM known WHERE status NOT IN ('queued', 'processing'))
SELECT w.media_id, min(w.execution_date) AS start_date, max(w.execution_date) AS last_waiting_date,
       count(*) AS snapshots, s.execution_date AS end_date, s.status AS outcome,
       (coalesce(end_date, last_waiting_date)::DATE - start_date::DATE)::INTEGER AS days_waited
FROM waiting w ASOF LEFT JOIN settled s ON s.media_id = w.media_id AND w.execution_date < s.execution_date
GROUP BY w.media_id, s.execution_date, s.status
