WITH dates AS (
    SELECT execution_date, execution_date::DATE AS day, coalesce(dims, 0) AS dim_before,
           coalesce(facts, 0) AS fact_before, dim_before > 0 AND fact_before > 0 AS complete
    FROM (SELECT execution_date, count(*) AS dims FROM dim_media GROUP BY ALL)
    FULL JOIN (SELECT execution_date, count(*) AS facts FROM fact_engagement GROUP BY ALL) USING (execution_date)
),
old AS (SELECT * FROM dates WHERE day < (SELECT max(day) - 29 FROM dates WHERE complete)),
judged AS (
    SELECT *, day NOT IN (SELECT day FROM old)
                  OR day IN (SELECT max(day) FROM old WHERE complete GROUP BY date_trunc('week', day)) AS kept
    FROM dates
)
SELECT execution_date, kept, dim_before, fact_before, if(kept, dim_before, 0) AS dim_after,
       if(kept, fact_before, 0) AS fact_after
FROM judged
