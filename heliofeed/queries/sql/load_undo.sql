SELECT process_date, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    max(speed) FILTER (NOT isnan(speed)) AS top_speed
FROM (
    SELECT id, speed, process_date FROM stored_ejections
    WHERE process_date IS DISTINCT FROM '2024-01-14'
    UNION ALL
    SELECT stored_id + (SELECT count(*) FROM weekly_batches) + row_number() OVER (), speed,
        process_date
    FROM weekly_batches, highest WHERE process_date = '2024-01-14')
GROUP BY process_date
