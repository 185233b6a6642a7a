WITH dates AS (
    SELECT process_date, max(run_id) AS last_run_id,
        max(run_id) FILTER (cause IS NULL) AS last_good_run_id
    FROM outcomes WHERE process_date IS NOT NULL GROUP BY process_date)
SELECT *,
    (SELECT count(*) FROM outcomes WHERE outcomes.process_date = dates.process_date
        AND (last_good_run_id IS NULL OR run_id > last_good_run_id)) AS failures,
    (SELECT count(*) FROM run_batches WHERE run_id = last_good_run_id) AS rows_at_stake
FROM dates
WHERE last_run_id IS DISTINCT FROM last_good_run_id
