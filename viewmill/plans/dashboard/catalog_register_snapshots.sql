WITH latest AS (
    SELECT max(execution_date) AS day FROM dim_media
    WHERE execution_date IN (SELECT execution_date FROM fact_engagement)
),
stored AS (
    SELECT 'dim_media' AS stored_in, execution_date, media_id FROM dim_media
    UNION ALL SELECT 'fact_engagement', execution_date, media_id FROM fact_engagement
),
scopes AS (
    SELECT table_name, scope, CASE scope WHEN 'date' THEN '2025-10-01' WHEN 'latest' THEN day END AS day
    FROM latest, (VALUES ('dim_media'), ('fact_engagement')) t(table_name),
         (VALUES ('all'), ('date'), ('latest')) s(scope)
)
SELECT table_name, scope, count(execution_date) AS row_count, count(DISTINCT media_id) AS media_count,
       count(DISTINCT execution_date) AS day_count, min(execution_date) AS first_date, max(execution_date) AS last_date
FROM scopes LEFT JOIN stored ON stored_in = table_name AND (scope = 'all' OR execution_date = day)
GROUP BY table_name, scope
