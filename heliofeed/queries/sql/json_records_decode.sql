SELECT response_id, position, run_id,
    time21_5, type, catalog, note, link, isMostAccurate, associatedCMEID,
    latitude, longitude, halfAngle, speed
FROM records
WHERE reason IS NULL
