SELECT analysis_id, time21_5, type, catalog, note, link, isMostAccurate, associatedCMEID,
    latitude, longitude, halfAngle, speed, count(*) OVER (PARTITION BY time21_5) AS merged_rows
FROM archive
WHERE is_complete
QUALIFY row_number() OVER (PARTITION BY time21_5 ORDER BY (speed, halfAngle, analysis_id) DESC) = 1
