WITH RECURSIVE newest AS (
    SELECT * FROM dim_media WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC) = 1
),
texts AS (
    SELECT media_id, duration_seconds, nullif(lower(trim(title, ' ')), '') AS title,
           nullif(lower(trim(description, ' ')), '') AS description
    FROM newest WHERE duration_seconds > 0
),
links AS (
    SELECT a.media_id AS a, b.media_id AS b FROM texts a JOIN texts b USING (duration_seconds)
    WHERE a.media_id <> b.media_id AND (a.title = b.title OR a.description = b.description)
),
reach(media_id, other) AS (
    SELECT a, a FROM links
    UNION SELECT media_id, b FROM reach JOIN links ON a = other
),
plays AS (
    SELECT media_id, plays FROM fact_engagement WHERE plays IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC, plays DESC) = 1
)
SELECT r.media_id, min(other) AS group_id, count(*) AS group_size,
       coalesce(max(plays) FILTER (other = r.media_id), 0) AS plays, coalesce(sum(plays), 0)::BIGINT AS group_plays
FROM reach r LEFT JOIN plays p ON p.media_id = other GROUP BY r.media_id
