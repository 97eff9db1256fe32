WITH binned AS (
    SELECT column_name, min(value) OVER measure AS low, max(value) OVER measure - low AS span,
        if(span = 0, 0, least(((value - low) * 100)::BIGINT * 50 // (span * 100)::BIGINT, 49))
            AS bin
    FROM fact_measures
    WHERE value IS NOT NULL
    WINDOW measure AS (PARTITION BY column_name)
), bins AS (
    SELECT column_name, low, span::DECIMAL(24, 2) * 0.02 AS width,
        unnest(range(if(span = 0, 1, 50)))::INT AS bin
    FROM (SELECT DISTINCT column_name, low, span FROM binned)
)
SELECT column_name, bins.bin, (bins.low + bins.bin * width)::DECIMAL(16, 4) AS lower_edge,
    (bins.low + (bins.bin + 1) * width)::DECIMAL(16, 4) AS upper_edge, count(span) AS frequency
FROM bins LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
