SELECT run_id, process_date, run_day - 7 AS start_date, run_day AS end_date,
    count(analysis_id) AS archive_rows
FROM runs LEFT JOIN archive ON event_day BETWEEN run_day - 7 AND run_day
GROUP BY ALL
