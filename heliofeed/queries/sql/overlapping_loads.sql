WITH covered AS (
    SELECT 'backfill' AS origin, run_day, process_date FROM sundays
    UNION SELECT 'rerun', run_day, process_date FROM runs
    WHERE requested_date IS NOT NULL AND run_day IS NOT NULL
),
written AS (
    SELECT origin, process_date,
        stored_id + row_number() OVER (ORDER BY origin, process_date) AS id
    FROM best JOIN covered ON event_day BETWEEN run_day - 7 AND run_day, highest
    UNION ALL SELECT 'stored', process_date, id FROM stored_ejections
),
stages(stage, committed) AS (
    VALUES ('prepared', []), ('rerun_committed', ['rerun']),
        ('backfill_committed', ['rerun', 'backfill'])
)
SELECT stage, process_date, origin, count(*) AS row_count, count(DISTINCT id) AS distinct_ids,
    min(id) AS min_id, max(id) AS max_id
FROM written w, stages
WHERE origin = (
    SELECT coalesce(max(c.origin), 'stored') FROM covered c
    WHERE c.process_date = w.process_date AND list_contains(committed, c.origin))
GROUP BY stage, process_date, origin
