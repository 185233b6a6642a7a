WITH reruns AS (
    SELECT run_id, process_date,
        lag(run_id) OVER (PARTITION BY process_date ORDER BY run_id) AS previous_run_id
    FROM outcomes WHERE cause IS NULL
    QUALIFY previous_run_id IS NOT NULL),
earlier AS (
    SELECT reruns.run_id, datetime_event, speed, halfAngle
    FROM reruns JOIN run_batches ON run_batches.run_id = previous_run_id),
later AS (SELECT run_id, datetime_event, speed, halfAngle FROM reruns JOIN run_batches USING (run_id))
SELECT run_id, previous_run_id, process_date, datetime_event,
    CASE WHEN earlier.speed IS NULL THEN 'added' WHEN later.speed IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    earlier.speed::FLOAT AS old_speed, later.speed::FLOAT AS new_speed
FROM earlier FULL JOIN later USING (run_id, datetime_event) JOIN reruns USING (run_id)
WHERE earlier.speed IS DISTINCT FROM later.speed OR earlier.halfAngle <> later.halfAngle
