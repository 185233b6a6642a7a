SELECT * FROM stored_ejections WHERE process_date IS DISTINCT FROM '2024-01-14'
