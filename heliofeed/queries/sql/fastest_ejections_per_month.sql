SELECT strftime(event_time, '%Y-%m') AS month,
    (row_number() OVER (PARTITION BY month ORDER BY speed DESC, id))::INT AS place,
    associatedCMEID, datetime_event, speed, halfAngle
FROM ejections
WHERE event_time IS NOT NULL AND isfinite(speed)
QUALIFY place <= 10
