SELECT analysis_id, uploaded_at, time21_5, type, catalog, note, link, isMostAccurate, associatedCMEID,
    latitude, longitude, halfAngle, speed
FROM archive
WHERE is_complete
