SELECT * FROM run_alerts
