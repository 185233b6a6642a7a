SELECT * FROM stored_ejections
