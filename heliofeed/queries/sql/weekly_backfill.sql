SELECT row_number() OVER (ORDER BY process_date, datetime_event) AS id, * FROM weekly_batches
