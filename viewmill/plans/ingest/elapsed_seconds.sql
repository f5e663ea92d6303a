SELECT run_id, end_time, duration_seconds,
       (epoch_us(end_time::TIMESTAMP) - epoch_us(start_time::TIMESTAMP)) / 1e6 AS elapsed_seconds
FROM run_ledger
