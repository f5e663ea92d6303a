WITH throttled AS (
    SELECT epoch_us(fetched_at) // 60000000 AS minute, count(*) AS requests,
           count(*) FILTER (http_status = 429) AS refused, count(*) FILTER (http_status <> 429) AS answered
    FROM (SELECT DISTINCT run_id, media_ref, fetched_at, http_status FROM stats_replies)
    GROUP BY ALL
    HAVING 100 * refused >= 5 * requests
)
SELECT strftime(make_timestamp(min(minute) * 60000000), '%Y-%m-%dT%H:%M:%S.%f') AS start_time,
       count(*) AS minutes, sum(requests)::BIGINT AS requests, sum(refused)::BIGINT AS refused,
       max(requests) / 60 AS peak_per_second, avg(answered) / 60 AS tolerated_per_second
FROM (SELECT *, minute - row_number() OVER (ORDER BY minute) AS spell FROM throttled)
GROUP BY spell
