SELECT * EXCLUDE (event_time, run_day)
    REPLACE (event_time::DATE::VARCHAR AS date_event, strftime(event_time, '%H:%M:%S') AS time_event),
    stored.date_event IS DISTINCT FROM event_time::DATE::VARCHAR
        OR stored.time_event IS DISTINCT FROM strftime(event_time, '%H:%M:%S') AS was_fixed
FROM stored
WHERE process_date IS NOT NULL AND event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY process_date, datetime_event ORDER BY id DESC) = 1
