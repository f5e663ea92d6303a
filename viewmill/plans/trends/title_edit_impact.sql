WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
daily AS (
    SELECT r.media_id, r.execution_date, r.day, greatest(r.plays - p.plays, 0) AS gain
    FROM readings r JOIN readings p ON p.media_id = r.media_id AND p.day = r.day - 1
),
edits AS (
    SELECT media_id, execution_date AS edit_date, lag(title) OVER w AS old_title, title AS new_title
    FROM dim_media WHERE media_id IS NOT NULL WINDOW w AS (PARTITION BY media_id ORDER BY execution_date)
    QUALIFY row_number() OVER w > 1 AND old_title IS DISTINCT FROM new_title
),
around AS (SELECT edits.*, gain, day - edit_date::DATE AS distance FROM edits LEFT JOIN daily USING (media_id))
SELECT media_id, edit_date, old_title, new_title,
       count(*) FILTER (distance BETWEEN -7 AND -1) AS days_before,
       avg(gain) FILTER (distance BETWEEN -7 AND -1) AS avg_before,
       count(*) FILTER (distance BETWEEN 1 AND 7) AS days_after,
       avg(gain) FILTER (distance BETWEEN 1 AND 7) AS avg_after, avg_after / nullif(avg_before, 0) AS lift
FROM around GROUP BY media_id, edit_date, old_title, new_title
