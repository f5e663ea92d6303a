WITH writes AS (
    SELECT DISTINCT write_id, media_info.project.id AS project_id, media_id, stats.play_count AS plays,
           ingestion_timestamp::TIMESTAMP AS written
    FROM raw_envelopes
),
marked AS (
    SELECT *, written > lag(written) OVER (PARTITION BY project_id ORDER BY written) + INTERVAL 30 MINUTE AS opens
    FROM writes
),
numbered AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY project_id ORDER BY written) AS session FROM marked)
SELECT project_id, strftime(min(written), '%Y-%m-%dT%H:%M:%S.%f') AS first_write,
       strftime(max(written), '%Y-%m-%dT%H:%M:%S.%f') AS last_write, count(*) AS writes,
       count(DISTINCT media_id) AS media, count(*) - count(plays) AS without_plays
FROM numbered GROUP BY project_id, session
