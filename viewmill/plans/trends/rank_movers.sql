WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
ranked AS (SELECT *, rank() OVER (PARTITION BY day ORDER BY plays DESC) AS place FROM readings),
today AS (SELECT max(execution_date)::DATE AS day FROM fact_engagement),
earlier AS (
    SELECT * FROM ranked WHERE execution_date = (
        SELECT max(execution_date) FROM fact_engagement WHERE execution_date::DATE <= (SELECT day - 7 FROM today))
)
SELECT media_id, c.plays, c.place AS current_rank, e.plays AS earlier_plays, e.place AS earlier_rank,
       e.place - c.place AS climb
FROM ranked c LEFT JOIN earlier e USING (media_id) WHERE c.day = (SELECT day FROM today)
