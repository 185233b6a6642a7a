SELECT * FROM ejection_analyses WHERE speed > 1500 AND NOT isnan(speed)
