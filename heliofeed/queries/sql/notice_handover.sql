WITH notices AS (
    SELECT run_id, notice, triggered_at < TIMESTAMP '2025-01-01' AS is_early,
        notice IN ('ok', 'error') AS is_status
    FROM (
        SELECT run_id, rule AS notice FROM run_alerts
        UNION ALL
        SELECT run_id, if(cause IS NULL, 'ok', 'error') FROM outcomes)
    JOIN run_requests USING (run_id)
)
SELECT 1 AS handover_round, run_id, notice, 1 AS attempt, is_status AS acknowledged
FROM notices WHERE is_early
UNION ALL
SELECT 2, run_id, notice, if(is_early, 2, 1), true FROM notices WHERE NOT (is_early AND is_status)
