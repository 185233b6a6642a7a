WITH fast AS (
    SELECT sector, event_time, speed, event_time > INTERVAL 24 HOUR
        + lag(event_time) OVER (PARTITION BY sector ORDER BY event_time) AS opens
    FROM ejections
    WHERE event_time IS NOT NULL AND isfinite(speed) AND speed >= 1000
        AND longitude BETWEEN -180 AND 180),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sector ORDER BY event_time) AS episode
    FROM fast)
SELECT sector, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS ejections,
    max(speed) AS top_speed
FROM numbered
GROUP BY sector, episode
HAVING count(*) >= 2
