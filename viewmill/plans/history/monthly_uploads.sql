WITH newest AS (
    SELECT * FROM dim_media WHERE media_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY media_id ORDER BY execution_date DESC) = 1
),
timed AS (
    SELECT *, CASE WHEN left(created_at, 4) <> '0000' AND regexp_full_match(created_at,
                       '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)')
                   THEN make_timestamp(epoch_us(try_cast(created_at AS TIMESTAMPTZ))) END AS created
    FROM newest
)
SELECT strftime(created, '%Y-%m') AS upload_month, count(*) AS uploads, count(*) FILTER (archived) AS archived_uploads,
       coalesce(sum(duration_seconds), 0) / 3600 AS content_hours,
       CASE WHEN upload_month IS NOT NULL
            THEN sum(count(*)) OVER (ORDER BY upload_month NULLS LAST) END::BIGINT AS library_size
FROM timed GROUP BY upload_month
