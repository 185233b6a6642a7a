SELECT * REPLACE (latitude::DOUBLE AS latitude, longitude::DOUBLE AS longitude,
    halfAngle::DOUBLE AS halfAngle, speed::DOUBLE AS speed)
FROM ejection_analyses
