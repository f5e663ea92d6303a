WITH loaded AS (
    SELECT execution_date, media_id, stats.play_count AS plays FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
),
catalogued AS (SELECT execution_date, count(*) AS dim_rows, count(media_id) AS media FROM dim_media GROUP BY ALL),
readings AS (SELECT execution_date, media_id, max(plays) AS plays FROM fact_engagement GROUP BY ALL),
calendar AS (
    SELECT execution_date,
           (SELECT arg_max(media, c.execution_date) FROM catalogued c
            WHERE c.execution_date <= d.execution_date) AS usual,
           (SELECT max(dim_rows) FROM catalogued c WHERE c.execution_date = d.execution_date) AS old_rows,
           (SELECT max(r.execution_date) FROM readings r WHERE r.execution_date < d.execution_date) AS earlier,
           (SELECT min(r.execution_date) FROM readings r WHERE r.execution_date > d.execution_date) AS later
    FROM (SELECT DISTINCT execution_date FROM loaded) d
),
counts AS (
    SELECT n.execution_date, count(n.media_id) AS media, coalesce(max(usual), 0) AS usual_media,
           count(n.plays) FILTER (n.media_id IS NOT NULL) AS measured,
           count(n.plays < e.plays) AS with_earlier, count(*) FILTER (n.plays < e.plays) AS below_earlier,
           count(n.plays > l.plays) AS with_later, count(*) FILTER (n.plays > l.plays) AS above_later,
           count(*) AS new_rows, coalesce(max(old_rows), 0) AS old_rows
    FROM loaded n
    JOIN calendar c ON c.execution_date = n.execution_date
    LEFT JOIN readings e ON e.media_id = n.media_id AND e.execution_date = c.earlier
    LEFT JOIN readings l ON l.media_id = n.media_id AND l.execution_date = c.later
    GROUP BY n.execution_date
),
judged AS (
    SELECT *, nullif(concat_ws(',',
        CASE WHEN media = 0 OR 100 * (usual_media - media) > 20 * usual_media THEN 'shrunk' END,
        CASE WHEN 100 * (media - measured) > 20 * media THEN 'unmeasured' END,
        CASE WHEN 100 * below_earlier > 10 * with_earlier THEN 'behind' END,
        CASE WHEN 100 * above_later > 10 * with_later THEN 'ahead' END), '') AS faults
    FROM counts
)
SELECT * EXCLUDE (new_rows, old_rows), CASE WHEN faults IS NULL THEN new_rows ELSE old_rows END AS published_rows
FROM judged
