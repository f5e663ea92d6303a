WITH final AS (
    SELECT * FROM run_ledger QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY end_time DESC) = 1
)
SELECT execution_date, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failed_runs,
       count(*) FILTER (status = 'SUCCESS' AND len(errors) > 0) AS runs_with_errors,
       count(*) FILTER (start_time::TIMESTAMP::DATE > execution_date::DATE) AS late_runs,
       sum(records_ingested)::BIGINT AS records, quantile_cont(duration_seconds, 0.5) AS median_seconds,
       quantile_cont(duration_seconds, 0.95) AS p95_seconds,
       sum(records_ingested) / nullif(sum(duration_seconds), 0) AS records_per_second
FROM final GROUP BY execution_date
