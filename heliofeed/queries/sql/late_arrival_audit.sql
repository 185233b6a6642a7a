SELECT analysis_id, event_day, if(count(run_id) = 0, 'never_covered', 'late') AS reason,
    max(triggered_at) AS last_run_at,
    (epoch_us(uploaded_at) - epoch_us(last_run_at)) // 1000000 AS late_seconds
FROM (FROM analyses WHERE is_wanted AND event_day IS NOT NULL)
LEFT JOIN runs ON event_day BETWEEN run_day - 7 AND run_day
GROUP BY analysis_id, event_day, uploaded_at
HAVING count(*) FILTER (triggered_at >= uploaded_at) = 0
