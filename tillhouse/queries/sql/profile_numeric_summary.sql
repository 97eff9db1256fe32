SELECT column_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
    count(*) FILTER (value = 0) AS zero_count, count(*) FILTER (value < 0) AS negative_count,
    min(value) AS min_value, max(value) AS max_value, avg(value) AS mean,
    stddev_samp(value) AS std_dev,
    CASE WHEN min_value < max_value THEN avg(d ** 3) / avg(d ** 2) ** 1.5 END AS skewness,
    CASE WHEN min_value < max_value THEN avg(d ** 4) / avg(d ** 2) ** 2 - 3 END AS kurtosis
FROM (SELECT *, value - avg(value) OVER (PARTITION BY column_name) AS d FROM fact_measures)
GROUP BY column_name
