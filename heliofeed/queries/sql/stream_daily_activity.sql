SELECT event_day, type, count(*) AS analyses,
    count(*) FILTER (speed > 1500 AND NOT isnan(speed)) AS fast,
    max(speed) FILTER (isfinite(speed)) AS top_speed,
    count(*) FILTER (uploaded_at > event_time + INTERVAL 168 HOUR) AS late
FROM analyses
WHERE event_day IS NOT NULL
GROUP BY event_day, type
