SELECT * FROM stored_ejections
UNION ALL
SELECT stored_id + row_number() OVER (ORDER BY datetime_event) AS id, weekly_batches.*
FROM weekly_batches, highest
WHERE process_date = '2024-01-14'
