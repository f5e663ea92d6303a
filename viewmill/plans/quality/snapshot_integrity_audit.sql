WITH dates AS (SELECT execution_date::DATE AS day FROM dim_media
    UNION SELECT execution_date::DATE FROM fact_engagement),
calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE::VARCHAR AS day FROM dates
)
SELECT day AS execution_date,
       (SELECT count(*) FROM dim_media WHERE execution_date = day) AS dim_rows,
       (SELECT count(*) FROM fact_engagement WHERE execution_date = day) AS fact_rows,
       (SELECT count(*) - count(media_id) FROM fact_engagement WHERE execution_date = day) AS null_id_facts,
       (SELECT count(media_id) - count(DISTINCT media_id) FROM fact_engagement
        WHERE execution_date = day) AS repeated_facts,
       (SELECT count(DISTINCT media_id) FROM fact_engagement ANTI JOIN dim_media USING (execution_date, media_id)
        WHERE execution_date = day) AS facts_without_dim,
       (SELECT count(DISTINCT media_id) FROM dim_media ANTI JOIN fact_engagement USING (execution_date, media_id)
        WHERE execution_date = day) AS dims_without_fact,
       CASE WHEN day IN (SELECT execution_date FROM dim_media)
            THEN if(day IN (SELECT execution_date FROM fact_engagement), 'complete', 'dim_only')
            ELSE if(day IN (SELECT execution_date FROM fact_engagement), 'fact_only', 'missing') END AS state
FROM calendar
