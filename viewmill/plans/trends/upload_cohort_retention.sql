WITH newest AS (
    SELECT * FROM dim_media WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC) = 1
),
uploads AS (
    SELECT media_id, media_type, try_cast(left(created_at, 10) AS DATE) AS uploaded FROM newest
    WHERE regexp_matches(created_at, '^\d{4}-\d\d-\d\d') AND left(created_at, 4) <> '0000'
      AND uploaded IS NOT NULL
),
readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
gains AS (
    SELECT *, greatest(plays - lag(plays) OVER w, 0) AS gain FROM readings
    WINDOW w AS (PARTITION BY media_id ORDER BY day) QUALIFY row_number() OVER w > 1
)
SELECT strftime(uploaded, '%Y-%m') AS cohort, date_trunc('week', day)::DATE::VARCHAR AS week_start,
       count(DISTINCT media_id) AS observed, count(DISTINCT media_id) FILTER (gain > 0) AS active,
       active / observed AS active_share, sum(gain)::BIGINT AS new_plays
FROM gains JOIN uploads USING (media_id) GROUP BY cohort, week_start
