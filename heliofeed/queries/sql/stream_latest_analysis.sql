SELECT analysis_id, uploaded_at, time21_5, type, catalog, note, link, isMostAccurate, associatedCMEID,
    latitude, longitude, halfAngle, speed
FROM analyses
WHERE is_valid AND associatedCMEID <> ''
QUALIFY row_number() OVER (PARTITION BY associatedCMEID
    ORDER BY (isMostAccurate, uploaded_at, analysis_id) DESC) = 1
