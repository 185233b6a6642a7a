SELECT * FROM stored_alerts
