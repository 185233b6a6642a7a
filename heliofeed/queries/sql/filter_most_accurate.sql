SELECT * FROM ejection_analyses WHERE isMostAccurate
