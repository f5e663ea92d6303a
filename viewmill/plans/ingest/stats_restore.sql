WITH writes AS (
    SELECT *, coalesce(stats.load_count, stats.play_count, stats.play_rate, stats.hours_watched,
                       stats.engagement, stats.visitors) IS NOT NULL AS measured,
           row_number() OVER (
               PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) AS age
    FROM raw_envelopes WHERE media_id IS NOT NULL
),
good AS (
    SELECT * FROM writes WHERE measured
    QUALIFY row_number() OVER (PARTITION BY execution_date, media_id ORDER BY age) = 1
)
SELECT execution_date, media_id, CASE WHEN g.measured THEN 'earlier_write' END AS repaired_from, w.name,
       w.media_info.hashed_id AS hashed_id, g.stats.play_count AS play_count, g.stats.hours_watched AS hours_watched
FROM writes w LEFT JOIN good g USING (execution_date, media_id)
WHERE w.age = 1 AND NOT w.measured
