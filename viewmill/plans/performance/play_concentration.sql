WITH readings AS (
    SELECT media_id, execution_date, execution_date::DATE AS day, max(plays) AS plays
    FROM fact_engagement WHERE media_id IS NOT NULL AND plays IS NOT NULL GROUP BY ALL
),
ranked AS (
    SELECT execution_date, plays, count(*) OVER snapshot AS n, sum(plays) OVER snapshot AS total,
           row_number() OVER (snapshot ORDER BY plays DESC, media_id) AS place,
           sum(plays) OVER (snapshot ORDER BY plays DESC, media_id) AS so_far
    FROM readings WHERE plays >= 0 WINDOW snapshot AS (PARTITION BY execution_date)
)
SELECT execution_date, n AS videos, total::BIGINT AS total_plays,
       sum(plays) FILTER (place <= ceil(n / 100)) / total AS top_1pct_share,
       sum(plays) FILTER (place <= ceil(n / 10)) / total AS top_10pct_share,
       min(place) FILTER (5 * so_far >= 4 * total) AS videos_for_80pct,
       sum((2 * (n + 1 - place) - n - 1)::HUGEINT * plays) / (n * total) AS gini
FROM ranked WHERE total > 0 GROUP BY execution_date, n, total
