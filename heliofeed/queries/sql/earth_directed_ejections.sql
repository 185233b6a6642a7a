SELECT associatedCMEID, speed, halfAngle,
    try(degrees(acos(cos(radians(latitude)) * cos(radians(longitude))))) AS offset_deg,
    134640321 / speed / 3600 AS transit_hours,
    event_time + to_minutes(floor(134640321 / speed / 60)::BIGINT) AS arrival_at
FROM ejections
WHERE event_time IS NOT NULL AND isfinite(latitude + longitude + halfAngle + speed)
    AND latitude BETWEEN -90 AND 90 AND speed >= 1 AND offset_deg <= halfAngle + 0.000001
