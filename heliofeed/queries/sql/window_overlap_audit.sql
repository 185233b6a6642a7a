SELECT datetime_event, count(*) AS stored_rows, count(DISTINCT process_date) AS batches,
    min(process_date) AS first_batch, max(process_date) AS last_batch,
    count(*) - count(DISTINCT [process_date]) AS repeats_in_batch,
    count(DISTINCT speed) > 1 AS speeds_differ
FROM stored_ejections
GROUP BY datetime_event
HAVING count(*) > 1
