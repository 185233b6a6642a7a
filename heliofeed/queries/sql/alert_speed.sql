SELECT * FROM stored_alerts WHERE rule = 'speed'
