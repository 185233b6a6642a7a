SELECT analysis_id, uploaded_at, time21_5, type, catalog, note, link, isMostAccurate, associatedCMEID,
    latitude, longitude, halfAngle, speed, fault[1] AS reason, fault[2] AS field_name
FROM (
    SELECT *, CASE
        WHEN time21_5 IS NULL THEN ['missing_required', 'time21_5']
        WHEN type IS NULL THEN ['missing_required', 'type']
        WHEN isMostAccurate IS NULL THEN ['missing_required', 'isMostAccurate']
        WHEN latitude IS NULL THEN ['missing_required', 'latitude']
        WHEN longitude IS NULL THEN ['missing_required', 'longitude']
        WHEN halfAngle IS NULL THEN ['missing_required', 'halfAngle']
        WHEN speed IS NULL THEN ['missing_required', 'speed']
        WHEN event_time IS NULL THEN ['bad_time', 'time21_5']
        WHEN length(type) > 256 THEN ['too_long', 'type']
        WHEN length(catalog) > 256 THEN ['too_long', 'catalog']
        WHEN length(link) > 256 THEN ['too_long', 'link']
        WHEN length(associatedCMEID) > 256 THEN ['too_long', 'associatedCMEID'] END AS fault
    FROM archive)
