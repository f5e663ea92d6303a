SELECT execution_date, count(*) FILTER (stage = 'raw') AS raw_rows, count(*) FILTER (stage = 'dim') AS dim_rows,
       count(*) FILTER (stage = 'fact') AS fact_rows
FROM (
    SELECT execution_date, 'raw' AS stage FROM raw_envelopes
    UNION ALL SELECT execution_date, 'dim' FROM dim_media
    UNION ALL SELECT execution_date, 'fact' FROM fact_engagement
)
GROUP BY execution_date
