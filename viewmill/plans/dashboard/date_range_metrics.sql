WITH ranges(date_range, days) AS (VALUES ('Last 7 days', 7), ('Last 30 days', 30), ('All time', NULL)),
readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
dates AS (
    SELECT DISTINCT date_range, execution_date FROM ranges JOIN fact_engagement
      ON days IS NULL OR execution_date::DATE > (SELECT max(execution_date)::DATE FROM fact_engagement) - days
),
sizes AS (
    SELECT date_range, count(DISTINCT execution_date) AS snapshots, count(*) AS fact_rows
    FROM dates JOIN fact_engagement USING (execution_date) GROUP BY ALL
),
media AS (
    SELECT date_range, media_id, arg_min(plays, day) AS first_plays, arg_max(plays, day) AS last_plays
    FROM dates JOIN readings USING (execution_date) GROUP BY ALL
)
SELECT date_range, coalesce(max(snapshots), 0) AS snapshots, coalesce(max(fact_rows), 0) AS fact_rows,
       count(media_id) AS videos, coalesce(sum(last_plays), 0)::BIGINT AS total_plays,
       sum(greatest(last_plays - first_plays, 0))::BIGINT AS plays_gained
FROM ranges LEFT JOIN sizes USING (date_range) LEFT JOIN media USING (date_range) GROUP BY date_range
