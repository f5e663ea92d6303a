SELECT execution_date, media_id, plays, unique_visitors FROM fact_engagement
WHERE execution_date::DATE > (SELECT max(execution_date)::DATE - 7 FROM fact_engagement)
