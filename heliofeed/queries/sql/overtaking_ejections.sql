WITH moving AS (
    SELECT * FROM ejections
    WHERE event_time IS NOT NULL AND isfinite(speed) AND speed >= 1 AND longitude BETWEEN -180 AND 180),
leaders AS (SELECT * FROM moving QUALIFY id = max(id) OVER (PARTITION BY sector, event_time))
SELECT moving.associatedCMEID, leaders.associatedCMEID AS leader_id,
    date_diff('minute', leaders.event_time, moving.event_time) AS wait_minutes,
    moving.speed, leaders.speed AS leader_speed,
    60 * wait_minutes * moving.speed * leaders.speed / (moving.speed - leaders.speed) AS meeting_km
FROM moving ASOF JOIN leaders
    ON moving.sector = leaders.sector AND moving.event_time > leaders.event_time
WHERE moving.speed > leaders.speed AND meeting_km < 134640321
