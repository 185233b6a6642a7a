SELECT run_id, process_date, if(cause IS NULL, 'OK', 'ERROR') AS status, cause,
    (SELECT count(*) FROM run_batches WHERE run_batches.run_id = outcomes.run_id) AS rows_loaded,
    subject, 'DAG finished with status: ' || subject AS body
FROM outcomes
