SELECT (ts::DATE + days::INT)::VARCHAR AS process_date, user_id,
    strftime(ts, '%Y-%m-%dT%H:%MZ') AS datetime_event, event_id, event_type AS type_event, value,
    props[:255] AS props, ts::DATE::VARCHAR AS date_event, strftime(ts, '%H:%M:00') AS time_event
FROM events, range(8) AS later(days)
WHERE isodow(ts::DATE + days::INT) = 7 AND NOT isnan(value)
    AND user_id IS NOT NULL AND event_type IS NOT NULL AND props IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY process_date, user_id, datetime_event
    ORDER BY (value, event_id, event_type, props[:255]) DESC) = 1
