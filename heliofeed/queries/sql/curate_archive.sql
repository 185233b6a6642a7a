SELECT time21_5 AS datetime_event, type AS type_event, catalog AS catalog_event,
    note[:255] AS note, link, isMostAccurate, associatedCMEID, latitude, longitude, halfAngle, speed,
    event_day::VARCHAR AS date_event, strftime(event_time, '%H:%M:%S') AS time_event
FROM archive
WHERE is_valid AND is_complete
QUALIFY row_number() OVER (PARTITION BY time21_5 ORDER BY (speed, halfAngle, type, catalog,
    note[:255], link, isMostAccurate, associatedCMEID, latitude, longitude) DESC) = 1
