SELECT * FROM stored_ejections ANTI JOIN runs USING (process_date)
UNION ALL
SELECT stored_id + row_number() OVER (ORDER BY process_date, datetime_event) AS id,
    run_batches.* EXCLUDE (run_id)
FROM run_batches, highest
WHERE run_id IN (SELECT max(run_id) FROM runs GROUP BY process_date)
