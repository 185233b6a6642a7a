SELECT * FROM ejection_analyses WHERE speed >= 500 AND NOT isnan(speed)
