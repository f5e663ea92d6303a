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
)
SELECT media_type, (day - uploaded)::INTEGER AS age_days, count(*) AS videos, avg(plays) AS avg_plays,
       quantile_cont(plays, 0.25) AS p25_plays, quantile_cont(plays, 0.5) AS median_plays,
       quantile_cont(plays, 0.75) AS p75_plays
FROM readings JOIN uploads USING (media_id) WHERE age_days BETWEEN 0 AND 28 GROUP BY media_type, age_days
