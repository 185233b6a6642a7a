SELECT process_date, count(*) AS row_count, count(*) AS distinct_ids,
    min(date_event) AS first_date, max(date_event) AS last_date,
    max(speed) FILTER (NOT isnan(speed)) AS top_speed
FROM stored_ejections
GROUP BY process_date
