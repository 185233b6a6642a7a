WITH days AS (
    SELECT unnest(generate_series(min(event_time)::DATE, max(event_time)::DATE, INTERVAL 1 DAY))::DATE
        AS event_day
    FROM ejections)
SELECT event_day, count(id) AS ejections, max(speed) FILTER (isfinite(speed)) AS top_speed,
    avg(count(id)) OVER (ORDER BY event_day ROWS 26 PRECEDING) AS mean_27d,
    (sum(count(id)) OVER (ORDER BY event_day))::BIGINT AS running_total
FROM days LEFT JOIN ejections ON event_time::DATE = event_day
GROUP BY event_day
