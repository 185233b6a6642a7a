WITH final AS (
    SELECT process_date, speed FROM stored
    UNION ALL
    SELECT process_date, speed FROM weekly_batches ANTI JOIN stored USING (process_date))
SELECT process_date,
    if(process_date IN (SELECT process_date FROM stored), 'kept', 'loaded') AS action,
    count(speed) AS row_count,
    max(speed) FILTER (NOT isnan(speed)) AS top_speed
FROM sundays LEFT JOIN final USING (process_date)
GROUP BY process_date
