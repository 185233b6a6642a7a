WITH candidates AS (
    SELECT 'speed' AS measure, unnest(generate_series(200, 3000, 100))::INT AS limit_value
    UNION ALL
    SELECT 'halfAngle', unnest(generate_series(30, 90, 5))::INT),
per_batch AS (
    SELECT measure, limit_value, process_date, count(*) FILTER (
        if(measure = 'speed', speed, halfAngle) > limit_value
        AND NOT isnan(if(measure = 'speed', speed, halfAngle))) AS n
    FROM candidates, stored_ejections
    WHERE process_date IS NOT NULL
    GROUP BY ALL)
SELECT measure, limit_value, coalesce(sum(n), 0)::BIGINT AS rows_above,
    count(*) FILTER (n > 0) AS batches_alerting,
    batches_alerting / nullif(count(n), 0) AS alert_rate, coalesce(max(n), 0) AS worst_batch_rows
FROM candidates LEFT JOIN per_batch USING (measure, limit_value)
GROUP BY measure, limit_value
