SELECT run_id, count(*) FILTER (fetched_at <= triggered_at + INTERVAL 1 HOUR) AS timely,
    count(response_id) - timely AS overdue, max(fetched_at) AS last_fetched_at,
    CASE WHEN count(response_id) = 0 THEN 'silent' WHEN overdue > 0 THEN 'slow' ELSE 'on_time'
        END AS state
FROM run_requests
LEFT JOIN (SELECT DISTINCT response_id, run_id, fetched_at FROM feed_responses) USING (run_id)
GROUP BY run_id
