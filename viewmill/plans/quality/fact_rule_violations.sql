WITH facts AS (
    SELECT *, [page_loads, plays, play_rate, hours_watched, engagement_pct, unique_visitors] AS measures
    FROM fact_engagement
),
checks AS (
    SELECT execution_date, 'null_id' AS rule_name, media_id IS NULL AS broken FROM facts
    UNION ALL SELECT execution_date, 'no_stats', list_count(measures) = 0 FROM facts
    UNION ALL SELECT execution_date, 'partial_stats', list_count(measures) BETWEEN 1 AND 5 FROM facts
    UNION ALL SELECT execution_date, 'negative', list_min(measures) < 0 FROM facts
    UNION ALL SELECT execution_date, 'plays_over_loads', plays > page_loads FROM facts
    UNION ALL SELECT execution_date, 'visitors_over_loads', unique_visitors > page_loads FROM facts
    UNION ALL SELECT execution_date, 'ratio_over_one', play_rate > 1 OR engagement_pct > 1 FROM facts
)
SELECT execution_date, rule_name, count(*) FILTER (broken) AS violations, count(*) AS checked,
       violations / checked AS share
FROM checks GROUP BY execution_date, rule_name
