WITH runs AS (
    SELECT run_id, token_error, make_timestamp(epoch_us(started_at)) AS started,
           make_timestamp(epoch_us(ended_at)) AS ended,
           coalesce(execution_date, strftime(started, '%Y-%m-%d')) AS execution_date
    FROM ingest_runs
),
replies AS (
    SELECT DISTINCT execution_date, run_id, media_ref, fetched_at, http_status,
           coalesce(http_status = 200 AND len(json_keys(try_cast(body AS JSON))) > 0, false) AS good
    FROM stats_replies JOIN runs USING (run_id) WHERE regexp_full_match(media_ref, '[0-9]+')
)
SELECT execution_date, media_ref, count(*) OVER media AS attempts, bool_or(good) OVER media AS had_good,
       http_status AS last_status,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status <> 200 THEN 'http_error'
            ELSE 'bad_body' END AS reason
FROM replies WINDOW media AS (PARTITION BY execution_date, media_ref)
QUALIFY row_number() OVER (media ORDER BY fetched_at DESC, run_id DESC) = 1 AND NOT good
