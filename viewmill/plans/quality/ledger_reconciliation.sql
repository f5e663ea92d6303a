WITH final AS (
    SELECT * FROM run_ledger QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY end_time DESC) = 1
),
said AS (SELECT execution_date, sum(records_ingested)::BIGINT AS records FROM final GROUP BY ALL),
landed AS (SELECT execution_date, count(DISTINCT write_id) AS writes FROM raw_envelopes GROUP BY ALL),
curated AS (
    SELECT execution_date, count(*) AS facts, count(DISTINCT media_id) AS media FROM fact_engagement GROUP BY ALL
)
SELECT execution_date, coalesce(records, 0) AS reported, coalesce(writes, 0) AS raw_writes,
       coalesce(facts, 0) AS fact_rows, coalesce(media, 0) AS fact_media, reported - fact_media AS difference,
       CASE WHEN facts > 0 THEN 'curated' WHEN writes > 0 THEN 'awaiting_curation'
            WHEN records > 0 THEN 'unaccounted' ELSE 'nothing_ingested' END AS state
FROM said FULL JOIN landed USING (execution_date) FULL JOIN curated USING (execution_date)
