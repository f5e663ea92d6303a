WITH replies AS (
    SELECT DISTINCT run_id, media_ref, make_timestamp(epoch_us(fetched_at)) AS fetched, http_status FROM stats_replies
),
windows AS (
    SELECT http_status, time_bucket(INTERVAL 5 MINUTE, fetched) - to_minutes(unnest([0, 5])) AS start FROM replies
)
SELECT strftime(start, '%Y-%m-%dT%H:%M:%S') AS window_start, count(*) AS requests,
       count(*) FILTER (http_status IS DISTINCT FROM 200) AS failures, count(*) FILTER (http_status = 429) AS throttled,
       count(*) - count(http_status) AS timeouts, failures / requests AS failure_rate
FROM windows GROUP BY start
