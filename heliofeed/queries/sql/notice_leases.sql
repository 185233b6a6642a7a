WITH notices AS (
    SELECT *, row_number() OVER (ORDER BY run_id, notice) AS place FROM (
        SELECT run_id, rule AS notice FROM run_alerts
        UNION ALL SELECT run_id, if(cause IS NULL, 'ok', 'error') FROM outcomes)
)
SELECT if(place <= 100, 0, 5) AS minute, run_id, notice, 1 AS attempt FROM notices WHERE place <= 200
UNION ALL (
    SELECT 10, run_id, notice, if(place <= 100, 2, 1) AS attempt FROM notices
    WHERE place > 200 OR place <= 100 AND notice NOT IN ('ok', 'error')
    ORDER BY attempt, place LIMIT 100)
