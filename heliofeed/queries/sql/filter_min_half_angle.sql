SELECT * FROM ejection_analyses WHERE halfAngle >= 30 AND NOT isnan(halfAngle)
