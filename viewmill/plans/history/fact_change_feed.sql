WITH winners AS (
    SELECT * FROM raw_envelopes
    QUALIFY row_number() OVER (
        PARTITION BY execution_date, media_id ORDER BY ingestion_timestamp DESC, write_id DESC) = 1
),
signed AS (
    SELECT media_id, media_name, page_loads, plays, play_rate, hours_watched, engagement_pct, unique_visitors,
           execution_date, -1 AS sign
    FROM fact_engagement WHERE execution_date IN (SELECT execution_date FROM winners)
    UNION ALL
    SELECT media_id, name, stats.load_count, stats.play_count, stats.play_rate, stats.hours_watched, stats.engagement,
           stats.visitors, execution_date, 1
    FROM winners
)
SELECT * EXCLUDE (sign), sum(sign)::BIGINT AS copies FROM signed GROUP BY ALL HAVING sum(sign) <> 0
