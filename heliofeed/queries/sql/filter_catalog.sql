SELECT * FROM ejection_analyses WHERE catalog = 'MAIN_DESK'
