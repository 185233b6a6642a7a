SELECT * FROM feed_responses
WHERE run_id NOT IN (SELECT run_id FROM feed_responses WHERE status_code IS DISTINCT FROM 200)
