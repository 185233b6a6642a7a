SELECT * FROM weekly_batches WHERE process_date = '2024-01-14' ORDER BY datetime_event LIMIT 20
