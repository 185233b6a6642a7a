WITH uploads AS (
    SELECT associatedCMEID, uploaded_at, speed, uploaded_at > INTERVAL 6 HOUR
        + lag(uploaded_at) OVER (PARTITION BY associatedCMEID ORDER BY uploaded_at) AS opens
    FROM analyses WHERE associatedCMEID <> ''),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY associatedCMEID ORDER BY uploaded_at) AS burst
    FROM uploads)
SELECT associatedCMEID, min(uploaded_at) AS started_at, max(uploaded_at) AS ended_at,
    count(*) AS analyses, min(speed) FILTER (isfinite(speed)) AS min_speed,
    max(speed) FILTER (isfinite(speed)) AS max_speed
FROM numbered
GROUP BY associatedCMEID, burst
HAVING count(*) >= 2
