WITH runs AS (
    SELECT run_id, token_error, make_timestamp(epoch_us(started_at)) AS started,
           make_timestamp(epoch_us(ended_at)) AS ended,
           coalesce(execution_date, strftime(started, '%Y-%m-%d')) AS execution_date
    FROM ingest_runs
)
SELECT run_id, execution_date, strftime(started, '%Y-%m-%dT%H:%M:%S.%f') AS start_time,
       strftime(ended, '%Y-%m-%dT%H:%M:%S.%f') AS end_time
FROM runs
