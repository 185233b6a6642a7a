SELECT process_date, 'OK' AS status, count(*) FILTER (is_wanted) AS extracted,
    count(*) FILTER (is_wanted AND is_valid AND is_complete) AS cleaned,
    count(DISTINCT time21_5) FILTER (is_wanted AND is_valid AND is_complete) AS deduplicated,
    deduplicated AS rows_loaded
FROM sundays LEFT JOIN archive ON event_day BETWEEN run_day - 7 AND run_day
GROUP BY process_date
