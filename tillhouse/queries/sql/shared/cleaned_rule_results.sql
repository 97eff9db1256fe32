SELECT snapshot, table_name, rule, count(*) FILTER (NOT passed) = 0 AS success,
    count(*) AS element_count, count(*) - count(passed) AS missing_count,
    count(*) FILTER (NOT passed) AS unexpected_count,
    100 * unexpected_count / nullif(count(passed), 0) AS unexpected_percent
FROM cleaned_verdicts
GROUP BY snapshot, table_name, rule
