SELECT CASE grouping(event_year, event_month, type_event)
        WHEN 0 THEN 'type' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all' END AS level,
    event_year, event_month, type_event, count(*) AS ejections,
    count(*) FILTER (speed > 1500) AS fast, avg(speed) AS mean_speed, max(speed) AS top_speed
FROM (
    SELECT *, year(event_time)::INT AS event_year, month(event_time)::INT AS event_month
    FROM ejections WHERE event_time IS NOT NULL AND isfinite(speed))
GROUP BY ROLLUP (event_year, event_month, type_event)
